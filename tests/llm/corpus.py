"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es or ing".split(),
    "de": "sch ei ung keit ver ge ü ä ach lich pf zu".split(),
    "es": "ción ñ os as ue ll rr ado ja í ó mente".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block bucket candidates cell component copies copy_no count draw evidence fingerprint identity key rank
    repeat route row row_key score size slice source_key spans toxic turn word
""".split()


def words(seed: int, count: int, lang: str = "en") -> list[str]:
    """Generate words of one to four syllables, so that a few are very frequent and most are rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed: int, count: int, lang: str = "en") -> str:
    return " ".join(words(seed, count, lang))


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, very long texts and words, and duplicate IDs and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, "12 34 !?"),
        (9005, generate_text(9005, 60_000)),
        (9006, "x" * 300_000),
        (9007, "naïve 🙂 İstanbul a\0b c"),
        (9008, generate_text(9008, 30)),
        (9008, generate_text(9008, 30)),
        (9009, generate_text(1, 20, "de")),
        (9009, generate_text(2, 25, "de")),
        (None, generate_text(9010, 30)),
        (None, None),
        (-(2**63), "one"),
    ]


def document_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Expand ``(doc_id, text[, lang[, source]])`` tuples to match the documents schema."""
    return [(*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that collide with operator column names."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, document_rows(rows)).repartition(3)
    )


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def tokenizer_edge_case_texts(count: int) -> list[str]:
    """Generate texts that exercise token boundaries: varied whitespace, contractions and rare characters."""
    fragments = [
        *"ab Z7'.,\n\r\t\x00\x1c\x85\xa0 　́éß語𠜎🙂€«",
        *[
            "  ",
            "   ",
            " ",
            " ",
            "'s",
            "'re",
            "'ll",
            "the",
            " the",
            "ing",
            "123",
            "...",
            "<s>",
            "<unk>",
            "<0x41>",
        ],
    ]
    rng = random.Random(count)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(count)
    ]
    return [
        *texts,
        "one <|endoftext|> two<|endoftext|>",
        "a lower ▁ block",
        " ",
        "end \n ",
    ]
