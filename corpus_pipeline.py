"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. All
stages except the last preserve the input columns, regardless of their names. Texts are never
truncated. Null and empty texts pass the filters, count as duplicates of each other, and are packed
as a single end token. Repeated rows are deduplicated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from quilltally.llm import decontamination, packing, pii, simhash, toxicity
from quilltally.llm.jobs import read_corpus_table, train_toxicity_chain
from quilltally.sources.scratch import replace_materialised


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``."""
    return toxicity.drop_toxic(docs, train_toxicity_chain(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders without dropping any documents."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, their checksum and packed position."""
    return packing.pack_pieces(
        packing.tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each intermediate result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = replace_materialised(docs, stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
