"""Build a sharded training set from raw documents: identify languages, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the output of the previous stage and the data directory. All but the last preserve
the input schema. Each result is written as Parquet, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lapsewise.llm import recipe
from lapsewise.llm.decontamination import drop_contaminated
from lapsewise.llm.language_id import fit_language_model
from lapsewise.llm.mixing import document_sizes, mix_documents
from lapsewise.llm.near_dedup import drop_near_duplicates
from lapsewise.llm.sharding import assign_shards, build_uniform_tree
from lapsewise.workspace import stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters, or in which no language accounts for half the words."""
    return fit_language_model(docs).keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, recipe.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. One document copy per source may be truncated."""
    mixed_df = mix_documents(docs, recipe.plan_standard_mix(document_sizes(docs)))
    return mixed_df.withColumn("n_chars", length("text").cast("long")).to(docs.schema)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot` within that shard."""
    return assign_shards(docs, build_uniform_tree(recipe.NUM_SHARDS))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the data directory."""
    docs = recipe.read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
