from __future__ import annotations

from unittest.mock import patch

import pyarrow as pa

from oddspend.llm import arrays


def test_iter_blocks_releases_unused_memory_after_last_block():
    batch = pa.record_batch({"text": ["one", "two", "three"]})
    with patch.object(pa, "default_memory_pool") as pool:
        release_counts = [
            pool().release_unused.call_count
            for _ in arrays.iter_blocks([batch, batch], "text", 4)
        ]
        assert release_counts == [0] * 6 and pool().release_unused.call_count == 1
