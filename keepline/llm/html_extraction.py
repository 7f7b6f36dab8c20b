"""Extract article text from web pages by classifying their text blocks with a decision tree."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, arrow_udf, col, xxhash64

from keepline.errors import InvalidInputError
from keepline.llm.arrays import values_of
from keepline.llm.documents import SEED, text_or_empty
from keepline.llm.html_blocks import FEATURES, extract_text_blocks
from keepline.sources.scratch import (
    new_scratch_path,
    materialize_and_count,
    scratch_scope,
)

MAX_LABELLED_BLOCKS = 100_000
MAX_DEPTH = 16
MIN_LEAF_BLOCKS = 10


def extract_page_blocks() -> Column:
    """Parse ``html`` into block structs of ``text`` and features, in page order. Label them to train a classifier."""
    block_type = pa.struct(
        [("text", pa.string()), *((name, pa.float64()) for name in FEATURES)]
    )

    @arrow_udf(
        f"array<struct<text string, {', '.join(f'{name} double' for name in FEATURES)}>>"
    )
    def parse_blocks(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_blocks(html) for html in values_of(pages)],
            pa.list_(block_type),
        )

    return parse_blocks(text_or_empty("html"))


@dataclass(frozen=True)
class BlockClassifier:
    """A decision tree compiled to a SQL predicate on a struct named ``block``."""

    condition: str

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_depth: int = MAX_DEPTH,
        max_blocks: int = MAX_LABELLED_BLOCKS,
    ) -> "BlockClassifier":
        """Train a tree to predict ``is_article`` on at most ``max_blocks`` rows. Rows with nulls are ignored."""
        spark = labelled_df.sparkSession
        valid_df = labelled_df.select(
            col("is_article").cast("double"), *FEATURES
        ).dropna()
        sample_df = valid_df.orderBy(xxhash64(*valid_df.columns)).limit(max_blocks)
        with scratch_scope(spark):
            train_df = sample_df.select(
                "is_article", array_to_vector(array(*FEATURES)).alias("features")
            )
            train_df, n_rows = materialize_and_count(train_df)
            if not n_rows:
                raise InvalidInputError("There are no labelled blocks to learn from.")
            estimator = DecisionTreeClassifier(
                labelCol="is_article",
                impurity="entropy",
                maxDepth=max_depth,
                minInstancesPerNode=MIN_LEAF_BLOCKS,
                seed=SEED,
            )
            model_path = new_scratch_path(spark, "block-tree")
            estimator.fit(train_df).write().save(model_path)
            nodes = {
                node.id: node
                for node in spark.read.parquet(f"{model_path}/data").collect()
            }
        return cls(_tree_to_sql(nodes, 0))

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Return each row's ``page_id``, ``url`` and ``text`` (article blocks in page order, joined by single spaces).

        Character references are decoded and whitespace within a block is collapsed. Null or empty pages, and
        pages with no article, produce an empty string. IDs and URLs pass through unchanged, including nulls and
        duplicates, and other columns are dropped. No shuffle is required.
        """
        article_texts_sql = (
            f"transform(filter(blocks, block -> {self.condition}), block -> block.text)"
        )
        blocks_df = pages_df.select(
            "page_id", "url", extract_page_blocks().alias("blocks")
        )
        return blocks_df.selectExpr(
            "page_id", "url", f"array_join({article_texts_sql}, ' ') AS text"
        )


def _tree_to_sql(nodes: dict[int, Row], node_id: int) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return str(node.prediction == 1).lower()
    predicate = f"block.{FEATURES[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]}D"
    return f"IF({predicate}, {_tree_to_sql(nodes, node.leftChild)}, {_tree_to_sql(nodes, node.rightChild)})"
