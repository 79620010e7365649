"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash document row key keep lines position fingerprint group first words at hits spans "
    "start end kind value term anchor owner shard bucket rate n_copies prior host path tag fit "
    "quality blocks is_probe score rank _place _lookup_doc_id"
).split()
SYLLABLES = {
    "en": "th er on an re he in ed nd ing".split(),
    "de": "sch ung keit ver ein ach zu ö ü ß".split(),
    "es": "ción os as ñ que ado ll mente rr ó".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to",
    "de": "der die und von",
    "es": "el los por con",
}


def prose(seed, n_words: int = 60, lang: str = "en") -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(f"{seed} {lang}")
    function_words = FUNCTION_WORDS[lang].split()

    def make_word() -> str:
        synthetic_word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        return rng.choice(function_words) if rng.random() < 0.35 else synthetic_word

    return " ".join(make_word() for _ in range(n_words))


def table(spark, rows, schema: str = "doc_id long, text string", n_partitions: int = 3):
    """Create a repartitioned DataFrame from ``rows``, with extra columns to test name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return (
        spark.createDataFrame(arrow_table)
        .repartition(n_partitions)
        .withColumns(extra_columns)
    )


def stored(data_dir, name: str, *columns) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
