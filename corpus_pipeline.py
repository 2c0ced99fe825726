"""From raw documents to training tokens, one stored stage after another.

Texts of poor quality go, one text of each group of near copies stays, repeated
passages are cut out, the sources are mixed to their target weights, and the mix
is tokenized. Each stage reads what the one before has stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.bpe import tokenized, tokenizer_file
from starloom.llm.mixing import keep_mixed
from starloom.llm.quality_outliers import keep_good_texts
from starloom.llm.repeated_passages import without_repeated_passages
from starloom.llm.simhash import keep_one_of_each_group
from starloom.llm.tables import read_table
from starloom.session import staged


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the fixed limits that are no outliers of their language and source."""
    return keep_good_texts(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the passages that occur more than once."""
    return without_repeated_passages(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target shares."""
    return keep_mixed(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, checked by decoding them."""
    return tokenized(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("repeated passages", passage_dedup),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs
