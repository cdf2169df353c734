"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from oddspend.operators.relational import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "x",
    "Two words",
    "İstanbul. ΟΔΟΣ, é, straße.. 漢字　かな 😀😀 a b \u0085 c d",
    "nul\0inside it's 3.14, don't<|endoftext|>stop <|startoftext|>. ́accent",
    "same line\r\nsame line\r\n\nsame line\nsame line",
]
# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """key document version node word words ids place line lines size counts votes kept quality score
    position epoch target taken head offset label block file directory license findings n_words n_lines token_ids
    decoded component_id fingerprint _salt _join_key dotted.name""".split()

_SYLLABLES = (
    "ba den fi gor hul ja kel mon nur pa ques ril sto tur ven wi zel ño ßa é".split()
)
_FUNCTION_WORDS = "the of and a to in is it".split()


def prose(seed: int, words: int = 120, per_line: int = 20) -> str:
    """Generate lines of synthetic words, each line ending in a period."""
    rng = random.Random(seed)

    def make_word() -> str:
        is_common = rng.random() < 0.35
        return (
            rng.choice(_FUNCTION_WORDS)
            if is_common
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )

    lines = (
        " ".join(make_word() for _ in range(min(per_line, words - start)))
        for start in range(0, words, per_line)
    )
    return "\n".join(f"{line[0].title()}{line[1:]}." for line in lines)


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text that is symbol-heavy, all caps or repetitive, depending on the seed."""
    clean = prose(seed, words).split()
    noisy = (
        [f"{word}###" for word in clean],
        [f"{word.upper()}!!" for word in clean],
        sorted(clean[:3] * (words // 3)),
    )
    return " ".join(noisy[seed % 3])


def add_typos(
    text: str, num_edits: int, rng: random.Random, alphabet: str = "xyzé"
) -> str:
    """Apply ``num_edits`` random character insertions, deletions or substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:pos] + rng.choice(alphabet) * num_inserted + text[pos + num_deleted :]
        )
    return text


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents from the texts, with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and any extra string columns, in at most three partitions."""
    columns = ["doc_id", "text", *extra_cols]
    schema = ", ".join(
        f"{name} {'long' if name == 'doc_id' else 'string'}" for name in columns
    )
    return literal_table(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).coalesce(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})
