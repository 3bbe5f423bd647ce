"""Jobs that run the operators with production settings on a folder of corpus tables.

The folder holds one Parquet file or folder ``NAME.parquet`` per table: ``documents`` (doc_id, text,
lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url,
html) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string

from quilltally.functions.expressions import aliased_columns, is_in
from quilltally.llm import (
    chat,
    decontamination,
    language,
    packing,
    pii,
    quality,
    simhash,
    site_templates,
    toxicity,
    winnowing,
)
from quilltally.sources.scratch import materialise

# Hold out a quarter of the documents from training for model evaluation.
IS_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 4 = 2, false)"
QUALITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def train_toxicity_chain(spark: SparkSession, folder: str) -> toxicity.ClassifierChain:
    """Train the toxicity classifier chain on the folder's labelled documents."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return toxicity.fit_chain(toxicity.build_labelled_examples(docs, labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict overall and per-category toxicity probabilities for each document."""
    scores = toxicity.predict_category_probabilities(
        spark, train_toxicity_chain(spark, folder), "text"
    )
    scored_df = read_corpus_table(spark, folder, "documents").select(
        "doc_id", scores.alias("scores")
    )
    return scored_df.selectExpr(
        "doc_id",
        f"scores.toxic >= {toxicity.TOXICITY_THRESHOLD} AS toxic",
        "scores.toxic AS score",
        *(f"scores.{category} AS p_{category}" for category in toxicity.SEED_WORDS),
    )


def format_and_audit_chats(turns: DataFrame) -> DataFrame:
    """Format plain-text turns and hash each conversation as parsed back from the output."""
    return chat.audit_conversations(
        chat.format_conversations(turns.withColumn("parts", chat.text_parts("text")))
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format every conversation for training, with its loss mask and token count."""
    turns = read_corpus_table(spark, folder, "conversations")
    return chat.format_conversations(turns.withColumn("parts", chat.text_parts("text")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = site_templates.extract_main_text(
        read_corpus_table(spark, folder, "pages")
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_chars"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark overlap and summarise the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_benchmark_overlap(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "overlap.n_words",
        *aliased_columns(
            n_hit="bigint(size(overlap.hit_words))",
            n_items="bigint(size(overlap.item_ids))",
            items_sha256="sha2(array_join(overlap.item_ids, ','), 256)",
        ),
        decontamination.is_contaminated(col("overlap")).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List the PII spans in each document, with counts and a hash for the basic PII types."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_corpus_table(spark, folder, "documents")
    count_exprs = {
        f"n_{pii_type}": f"bigint(size(filter(found, s -> s.kind = '{pii_type}')))"
        for pii_type in pii.BASIC_PII_TYPES
    }
    basic_spans_expr = f"filter(found, s -> {is_in('s.kind', pii.BASIC_PII_TYPES)})"
    return docs.select("doc_id", pii.detect_pii("text").alias("found")).select(
        "doc_id",
        *aliased_columns(
            **count_exprs,
            base_sha256=f"sha2({serialize_spans(basic_spans_expr)}, 256)",
            spans=serialize_spans("found"),
        ),
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document piece to a training sequence, with a checksum of its token ids."""
    pieces = packing.tokenize_into_pieces(read_corpus_table(spark, folder, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the quality model on the labelled training split and score all documents."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    statistics = quality.text_statistics("text").alias("statistics")
    features_df = materialise(
        docs.select("doc_id", *aliased_columns(held_out=IS_HELD_OUT), statistics)
    )
    train_labels_df = (
        labels.filter(f"NOT {IS_HELD_OUT}")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="min(quality)"))
    )
    model = quality.fit_quality_model(features_df.join(train_labels_df, "doc_id"))
    scored_df = features_df.select(
        "doc_id", "held_out", model.score("statistics").alias("score")
    )
    return scored_df.selectExpr("*", f"int(score >= {QUALITY_THRESHOLD}D) AS predicted")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the positions and hashes of each document's winnowing fingerprints."""
    docs = read_corpus_table(spark, folder, "documents")
    fingerprints_df = docs.select("doc_id", winnowing.winnow("text").alias("marks"))
    return fingerprints_df.select("doc_id", "marks.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the language model on the training split and detect the languages of all documents."""
    docs = read_corpus_table(spark, folder, "documents")
    model = language.fit_language_model(docs.filter(f"NOT {IS_HELD_OUT}"))
    prediction = language.detect_language_mixture(spark, model, "text").alias("found")
    shares_expr = "transform(found.mixture, part -> format_string('%s:%.3f', part.lang, part.share))"
    return docs.select("doc_id", prediction).select(
        "doc_id",
        *aliased_columns(
            held_out=IS_HELD_OUT,
            lang_pred="found.lang",
            score="found.score",
            mixture=f"array_join({shares_expr}, ',')",
        ),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash and the lowest id among its near duplicates."""
    groups_df = simhash.group_near_duplicates(
        read_corpus_table(spark, folder, "documents")
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


JOBS = (
    page_texts,
    document_languages,
    quality_scores,
    toxicity_scores,
    simhash_groups,
    document_fingerprints,
    benchmark_contamination,
    personal_data_spans,
    formatted_conversations,
    packing_plan,
)
