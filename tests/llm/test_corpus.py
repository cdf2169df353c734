from __future__ import annotations

from pyspark.sql.functions import col

from oddspend.llm.corpus import fetch_texts, keyed_texts, settle
from oddspend.session import clone_session
from tests.comparing import collect_as_dict
from tests.llm.corpora import corpus, prose
from tests.sessions import get_shuffle_write_bytes


def test_fetch_texts_does_not_shuffle_unrequested_texts(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = [prose(seed, 600) for seed in range(400)]
    texts_df = keyed_texts(corpus(session, texts))
    selected_df = texts_df.filter(col("key.doc_id") % 40 == 1)
    keys_df = settle(selected_df.select("key"))
    bytes_before = get_shuffle_write_bytes(spark)
    fetched = (
        fetch_texts(texts_df.union(texts_df), keys_df)
        .select("key.doc_id", "text")
        .collect()
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 0.3 * sum(map(len, texts))
    assert sorted(fetched) == sorted(
        collect_as_dict(selected_df, "key.doc_id", "text").items()
    )
