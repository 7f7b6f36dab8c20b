"""A Merkle manifest of a corpus: one root hash covering all documents, and a tree version per modified document.

Every row is a leaf. The leaves of a source, sorted by id, form a subtree whose root is the source's *subroot*. The
subroots, sorted by source, form the tree under the *root*. While a level has more than one node, each group of
``arity`` consecutive nodes is hashed into a parent, including a final partial group. A node is the SHA-256 of its
children's concatenated hex digests.

Trees are built in aligned blocks of a few levels. The block roots are the leaves of the next tier of blocks, so
aggregation groups never exceed the block size, regardless of the size or number of sources. The path from each block
root to the overall root is then propagated top-down, tier by tier.

The tree is persistent (Driscoll et al., "Making Data Structures Persistent", 1989). Nodes are immutable and reference
their children by digest. Each modified leaf gets its own version by path copying: its ancestors are copied, within
its block and through the upper tiers, and all other nodes are shared with the manifest.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    floor,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from keepline.errors import InvalidInputError, require_columns
from keepline.functions.values import quoted
from keepline.operators.ordering import OrderedRows
from keepline.sources.scratch import materialize, materialize_and_count
from keepline.sources.storage import (
    resolve_input_path,
    publishing,
    read_tables,
    write_tables,
)

INTACT = "intact"
TAMPERED = "tampered"
MISSING = "missing"

_MANIFEST_PARTS = {
    "layout": "the layout",
    "leaves": "the leaves",
    "blocks": "the blocks",
}
# A path has one step per ancestor, from parent to root: the ancestor's children and the index of the child on the path.
_PATH_SCHEMA = "array<struct<children array<string>, slot int>>"


@dataclass(frozen=True)
class TreeLayout:
    """The columns hashed into a leaf, the tree's fan-out, and the levels per block (which do not affect digests)."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3
    block_levels: int = 5

    def __post_init__(self):
        if (
            self.arity < 2
            or self.block_levels < 1
            or not {"doc_id", "source"} <= set(self.fields)
        ):
            raise InvalidInputError(
                "A node needs two children, a block one level, and a leaf doc_id and source."
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels

    def leaf(self) -> Column:
        """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
        return sha2(concat(*map(_length_prefix, self.fields)), 256).alias("leaf")


@dataclass(frozen=True)
class Manifest:
    """The materialized ``leaves`` and bottom-tier ``blocks``, with their levels and root paths. No text is stored.

    In every field, null hashes differently from the empty string. Null sources and null ids sort first.
    Rows with the same id are sorted by digest, and each duplicate row gets its own leaf. Columns outside the
    layout are ignored. An empty table has no root and produces empty results.
    """

    layout: TreeLayout
    leaves: DataFrame
    blocks: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, layout: TreeLayout = TreeLayout()) -> "Manifest":
        """Hash each row before any shuffle, then build the trees from the digests."""
        require_columns(docs, layout.fields, "the documents")
        # The row id only breaks ties between duplicates, so it spreads them across tasks without changing the result.
        row_id = monotonically_increasing_id().alias("serial")
        tree_id = unhex(sha2(_length_prefix("source"), 256)).alias("tree")
        hashed = docs.select(tree_id, "source", "doc_id", layout.leaf(), row_id)
        leaves = materialize(
            _with_node_positions(hashed, ["doc_id", "leaf", "serial"]).drop("serial")
        )

        def build_subroot_paths(subroots: DataFrame) -> DataFrame:
            with_source = subroots.join(
                leaves.filter("place = 0").select("tree", "source"), "tree"
            )
            sources = materialize(
                _with_node_positions(
                    with_source.selectExpr(
                        "0 AS tree", "tree AS of_source", "source", "digest"
                    ),
                    ["source"],
                )
            )
            paths = _build_paths(
                _build_blocks(sources, layout, build_root_path), layout
            ).drop("subroot")
            source_paths = sources.join(paths, ["tree", "place"])
            return source_paths.selectExpr(
                "of_source AS tree", "0L AS place", "path", "digest AS subroot", "root"
            )

        def build_root_path(root: DataFrame) -> DataFrame:
            empty_path = f"CAST(array() AS {_PATH_SCHEMA}) AS path"
            return root.selectExpr(
                "tree", "place", empty_path, "digest AS subroot", "digest AS root"
            )

        return cls(
            layout,
            leaves,
            materialize(
                _build_blocks(
                    leaves.withColumnRenamed("leaf", "digest"),
                    layout,
                    build_subroot_paths,
                )
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the latest manifest published to ``path`` by ``save``."""
        layout, leaves, blocks = read_tables(
            spark, resolve_input_path(spark, path, "the manifest"), _MANIFEST_PARTS
        ).values()
        return cls(TreeLayout(**layout.first().asDict()), leaves, blocks)

    def save(self, path: str) -> None:
        """Publish the manifest, so that a copy of the corpus can be audited without the original."""
        spark = self.leaves.sparkSession
        layout = spark.createDataFrame(
            [asdict(self.layout) | {"fields": list(self.layout.fields)}]
        )
        with publishing(spark, path) as output_dir:
            write_tables(
                dict(zip(_MANIFEST_PARTS, (layout, self.leaves, self.blocks))),
                output_dir,
            )

    def root(self) -> str | None:
        """Return the root digest of the corpus."""
        block = self.blocks.select("root").first()
        return block.root if block else None

    def proofs(self) -> DataFrame:
        """Return each leaf's inclusion proof: ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path`` to the root."""
        return self._with_paths(self.leaves, ["doc_id", "leaf"])

    def audit(self, received: DataFrame) -> DataFrame:
        """Verify a copy of the corpus against the manifest. Return the columns of ``proofs`` plus, for each leaf:

        ``status``
            ``intact`` if a received row has the same digest. Otherwise ``tampered`` if an ``unlisted`` row has the same
            id, in which case the matching row with the smallest digest replaces the leaf. Otherwise ``missing``.
        ``version``
            The new nodes created by replacing only this leaf, from leaf to root, each with its ``digest`` and
            ``children``. Empty unless the leaf was tampered with.
        ``folded_root`` and ``verified``
            The root of that tree version (null for a missing leaf) and whether it matches the manifest's root.
        """
        differences = materialize(self._differences(received))
        unmatched_leaves = differences.filter("is_listed").selectExpr(
            "struct(doc_id) AS owner", "leaf", "true AS is_lost"
        )
        unlisted_by_id = differences.filter("NOT is_listed").groupBy(
            struct("doc_id").alias("owner")
        )
        changes = unmatched_leaves.join(
            unlisted_by_id.agg(F.min("leaf").alias("new_leaf")), "owner", "left"
        ).drop("owner")
        # Both sides are materialized, so Spark can split a partition skewed by a heavily duplicated row.
        with_status = self.leaves.join(materialize(changes), "leaf", "left").withColumn(
            "status",
            when(isnull("is_lost"), INTACT)
            .when(isnull("new_leaf"), MISSING)
            .otherwise(TAMPERED),
        )
        proofs = self._with_paths(with_status, ["doc_id", "leaf", "status", "new_leaf"])
        new_root = try_element_at(col("version")["digest"], lit(-1))
        return (
            proofs.withColumn("version", _copy_path(col("new_leaf"), col("path")))
            .withColumn(
                "folded_root",
                when(col("status") == INTACT, col("root")).otherwise(new_root),
            )
            .withColumn("verified", expr("folded_root <=> root"))
            .drop("new_leaf")
        )

    def unlisted(self, received: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of each distinct row that is not in the manifest (added or modified)."""
        return (
            self._differences(received).filter("NOT is_listed").select("doc_id", "leaf")
        )

    def _differences(self, received: DataFrame) -> DataFrame:
        """Return the symmetric difference of the digests, with ``is_listed`` marking those from the manifest."""
        require_columns(received, self.layout.fields, "the documents to audit")
        listed = self.leaves.selectExpr("doc_id", "leaf", "true AS listed")
        combined = listed.union(
            received.select("doc_id", self.layout.leaf(), lit(False))
        )
        membership = combined.groupBy("doc_id", "leaf").agg(
            F.min("listed").alias("is_listed"), F.max("listed").alias("ever")
        )
        return membership.filter("is_listed = ever").drop("ever")

    def _with_paths(
        self, leaves: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Join leaves to their blocks and build paths after the shuffle, since a path is much larger than a leaf."""
        block_size = self.layout.block_size
        leaf_struct = struct(
            *passthrough_cols, expr(f"place % {block_size} AS position")
        )
        leaves_by_block = leaves.groupBy(
            "tree", expr(f"place div {block_size} AS block")
        ).agg(collect_list(leaf_struct).alias("own"))

        def with_path(leaf: Column) -> Column:
            path = concat(_path_in_block(leaf["position"], self.layout.arity), "above")
            return struct(
                *(leaf[name].alias(name) for name in passthrough_cols),
                "subroot",
                "root",
                path.alias("path"),
            )

        return leaves_by_block.join(self.blocks, ["tree", "block"]).select(
            inline(transform("own", with_path))
        )


def compute_root(leaf: Column, path: Column) -> Column:
    """Compute the root from a leaf and its path, so a document can be verified against a trusted root alone."""
    return try_element_at(_copy_path(leaf, path)["digest"], lit(-1))


def sibling_digests(path: Column | str = "path") -> Column:
    """Return the sibling digests along a path, from leaf to root and left to right within each level."""

    def get_siblings(step: Column) -> Column:
        return F.filter(step["children"], lambda _, slot: slot != step["slot"])

    return flatten(transform(path, get_siblings))


def hash_children(digests: Column) -> Column:
    """Compute a parent digest from an array of child digests."""
    return sha2(array_join(digests, ""), 256)


def _length_prefix(field: str) -> Column:
    value = f"string({quoted(field)})"
    return expr(f"coalesce(concat(octet_length({value}), ':', {value}), '-')")


def _copy_path(leaf: Column, path: Column) -> Column:
    """Return the new leaf and a copy of each ancestor, with only the child on the path replaced."""

    def copy_ancestor(acc: Column, step: Column) -> Column:
        new_child = element_at(acc, -1)["digest"]
        children = transform(
            step["children"],
            lambda child, i: when(i == step["slot"], new_child).otherwise(child),
        )
        return array_append(
            acc,
            struct(hash_children(children).alias("digest"), children.alias("children")),
        )

    empty = array().cast("array<struct<digest string, children array<string>>>")
    initial = array_append(
        empty,
        struct(leaf.alias("digest"), array().cast("array<string>").alias("children")),
    )
    return when(leaf.isNotNull(), aggregate(path, initial, copy_ancestor)).otherwise(
        empty
    )


def _with_node_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based index in its ``tree`` as ``place``, and that tree's node count as ``width``."""
    ordered = OrderedRows(nodes, order_by, ["tree"], use_all_tasks=True).accumulate(
        {"place": "1"}, {"width": "1"}
    )
    return ordered.withColumn("place", col("place") - 1)


def _build_blocks(
    nodes: DataFrame,
    layout: TreeLayout,
    build_upper_paths: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Group indexed nodes into blocks with the path ``above`` each. ``build_upper_paths`` supplies tree roots' paths."""
    block_size = layout.block_size
    digests = sort_array(collect_list(struct("place", "digest")))["digest"]
    grouped = nodes.groupBy(
        "tree", "width", expr(f"place div {block_size} AS block")
    ).agg(digests.alias("levels"))
    blocks, n_unfinished = materialize_and_count(
        grouped.withColumn("levels", _build_levels(layout)),
        f"int(width > {block_size})",
    )
    block_roots = blocks.selectExpr(
        "tree",
        "block AS place",
        f"(width + {block_size - 1}) div {block_size} AS width",
        "element_at(levels, -1)[0] AS digest",
    )
    paths = (
        _build_paths(_build_blocks(block_roots, layout, build_upper_paths), layout)
        if n_unfinished
        else build_upper_paths(block_roots)
    )
    return blocks.drop("width").join(
        paths.withColumnsRenamed({"place": "block", "path": "above"}), ["tree", "block"]
    )


def _build_levels(layout: TreeLayout) -> Column:
    """Build a block's levels bottom-up, adding parents while a level has multiple nodes across the whole tree."""
    arity = layout.arity

    def add_level(levels: Column, span: Column) -> Column:
        children = element_at(levels, -1)
        group_starts = sequence(lit(1), size(children), lit(arity))
        parents = transform(
            group_starts, lambda start: hash_children(F.slice(children, start, arity))
        )
        return when(col("width") > span, array_append(levels, parents)).otherwise(
            levels
        )

    spans = lit([arity**level for level in range(layout.block_levels)])
    return aggregate(spans, array("levels").cast("array<array<string>>"), add_level)


def _path_in_block(position: Column, arity: int) -> Column:
    """Return the path from a node on a block's bottom level to the block root."""

    def build_step(level: Column, height: Column) -> Column:
        idx = floor(position / F.pow(arity, height)).cast("int")
        return struct(
            F.slice(level, idx - idx % arity + 1, arity).alias("children"),
            (idx % arity).alias("slot"),
        )

    return transform(F.slice("levels", 1, size("levels") - 1), build_step)


def _build_paths(blocks: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return the index (``place``) and full ``path`` of each node on the blocks' bottom level."""

    def build_node(_: Column, position: Column) -> Column:
        node_index = col("block") * layout.block_size + position
        return struct(
            node_index.alias("place"),
            concat(_path_in_block(position, layout.arity), "above").alias("path"),
        )

    return blocks.select(
        "tree", inline(transform(col("levels")[0], build_node)), "subroot", "root"
    )
