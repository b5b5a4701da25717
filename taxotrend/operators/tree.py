"""Build the heading tree and convert it to and from nested JSON of labels and children."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.functions.codes import SEPARATOR, code_prefix, parent_code, segment_count
from taxotrend.functions.text import to_json_value

# Schema of a JSON tree node, with its children kept as an unparsed JSON string.
NODE_SCHEMA = "struct<label: string, children: string>"


def build_tree_nodes(labels: DataFrame) -> DataFrame:
    """Build a node for each labelled code and its ancestors. Missing ancestors get a null label."""
    ancestors = labels.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), segment_count("tid")))
    )
    ancestors = ancestors.select(
        code_prefix("tid", F.col("depth")).alias("tid"),
        "depth",
        "label",
        (segment_count("tid") - F.col("depth")).alias("distance"),
    )
    node_label = F.max(F.when(F.col("distance") == 0, F.col("label")))
    return (
        ancestors.groupBy("tid", "depth")
        .agg(node_label.alias("label"))
        .select(
            "tid",
            parent_code("tid").alias("parent_tid"),
            F.substring_index("tid", SEPARATOR, -1).alias("segment"),
            "depth",
            "label",
        )
    )


def with_subtree_sizes(nodes: DataFrame) -> DataFrame:
    """Add each node's ``child_count`` and ``descendant_count``."""
    distance = F.col("distance")
    subtree_sizes = (
        nodes.withColumn(
            "distance", F.explode(F.sequence(F.lit(0), F.col("depth") - 1))
        )
        .groupBy(code_prefix("tid", F.col("depth") - distance).alias("tid"))
        .agg(
            F.count_if(distance == 1).alias("child_count"),
            F.count_if(distance > 0).alias("descendant_count"),
        )
    )
    return nodes.join(subtree_sizes, "tid")


def render_json_lines(nodes: DataFrame) -> DataFrame:
    """Render the body of the JSON tree as rows with a ``line`` and its sort key, ``place``.

    Each node emits an opening and a closing line. The keys sort in depth-first order, so a regular
    distributed sort produces the nesting without collecting any subtree into a single row.
    """
    opening_key = F.transform(
        F.split("tid", SEPARATOR), lambda segment: _step(segment, closes=False)
    )
    indent = F.repeat(F.lit("  "), F.col("depth"))
    opening_line = F.format_string(
        '%s%s: {"label": %s, "children": {',
        indent,
        to_json_value("segment"),
        to_json_value("label"),
    )
    closing_line = F.concat(
        indent, F.when(F.col("next_sibling").isNull(), "}}").otherwise("}},")
    )
    closing_key = F.array_append(opening_key, _step(F.lit(""), closes=True))
    lines = F.array(
        F.struct(opening_key.alias("place"), opening_line.alias("line")),
        F.struct(closing_key.alias("place"), closing_line.alias("line")),
    )
    sibling_window = Window.partitionBy("parent_tid").orderBy("segment")
    return nodes.withColumn("next_sibling", F.lead("tid").over(sibling_window)).select(
        F.inline(lines)
    )


def extract_json_labels(roots: DataFrame, max_depth: int) -> DataFrame:
    """Extract each node's code and label from the JSON tree's roots, down to ``max_depth``."""
    nodes = roots.select(F.col("key").alias("tid"), "value.label", "value.children")
    children = F.transform(
        F.map_entries(F.from_json("children", f"map<string, {NODE_SCHEMA}>")),
        lambda child: F.struct(
            F.concat_ws(SEPARATOR, "tid", child["key"]).alias("tid"),
            child["value"]["label"].alias("label"),
            child["value"]["children"].alias("children"),
        ),
    )
    visited_node = F.struct("tid", "label", F.lit("{}").alias("children"))
    for _ in range(1, max_depth):
        nodes = nodes.select(F.inline(F.array_append(children, visited_node)))
    return nodes.select("tid", "label")


def _step(segment: Column, closes: bool) -> Column:
    return F.struct(F.lit(closes).alias("closes"), segment.alias("segment"))
