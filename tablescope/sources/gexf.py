"""GEXF 1.2 graph documents for graph viewers, written and parsed from the executors.

Each element is one text line built with column expressions.  Lines are globally sorted by
(section, key) before the text writer runs, so part file i holds the i-th range of lines and
the part files, concatenated in name order, form one well-formed document: header, nodes,
edges, footer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GEXF_NS = "http://gexf.net/1.2"
VIZ_NS = "http://gexf.net/1.2/viz"

# XML 1.0 has no representation for these control characters, even as references.
_XML_ILLEGAL = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"


def xml_escape(c: Column) -> Column:
    """Escape text for an XML attribute; line breaks and tabs become character references."""
    out = F.regexp_replace(c, _XML_ILLEGAL, "")
    for raw, ref in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                     ("'", "&apos;"), ("\t", "&#9;"), ("\n", "&#10;"), ("\r", "&#13;")):
        out = F.replace(out, F.lit(raw), F.lit(ref))
    return out


def xml_unescape(c: Column) -> Column:
    out = c
    for ref, raw in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"),
                     ("&#9;", "\t"), ("&#10;", "\n"), ("&#13;", "\r"), ("&amp;", "&")):
        out = F.replace(out, F.lit(ref), F.lit(raw))
    return out


def _attr(name: str, value: Column) -> Column:
    return F.concat(F.lit(f' {name}="'), value, F.lit('"'))


def write_gexf(
    vertices: DataFrame,
    edges: DataFrame,
    path: str,
    directed: bool = True,
    description: str = "",
    positions: str | None = None,
    scale: float = 1.0,
) -> None:
    """Write ``vertices(id, label[, coords])`` and ``edges(source, target, label)`` as GEXF.

    Labels are escaped and a null label is written empty.  With ``positions`` naming an array
    column of 2 or 3 coordinates, each node gets a ``viz:position`` of coordinates x scale;
    the scale changes drawn positions only.
    """
    spark = vertices.sparkSession
    kind = "directed" if directed else "undirected"
    header = [
        '<?xml version="1.0" encoding="UTF-8"?>',
        f'<gexf xmlns="{GEXF_NS}" xmlns:viz="{VIZ_NS}" version="1.2">',
        f"<meta><description>{description}</description></meta>",
        f'<graph mode="static" defaultedgetype="{kind}">',
        "<nodes>",
    ]
    middle = ["</nodes>", "<edges>"]
    footer = ["</edges>", "</graph>", "</gexf>"]
    fixed = (
        [(0, i, 0, line) for i, line in enumerate(header)]
        + [(2, i, 0, line) for i, line in enumerate(middle)]
        + [(4, i, 0, line) for i, line in enumerate(footer)]
    )
    frame = spark.createDataFrame(fixed, "section INT, k1 BIGINT, k2 BIGINT, value STRING")

    label = xml_escape(F.coalesce(F.col("label").cast("string"), F.lit("")))
    node_attrs = F.concat(_attr("id", F.col("id").cast("string")), _attr("label", label))
    if positions:
        p = F.transform(F.col(positions), lambda x: x * F.lit(float(scale)))
        xyz = F.concat(
            _attr("x", p[0].cast("string")),
            _attr("y", p[1].cast("string")),
            F.when(F.size(p) > 2, _attr("z", p[2].cast("string"))).otherwise(F.lit("")),
        )
        node = F.concat(F.lit("<node"), node_attrs, F.lit("><viz:position"), xyz, F.lit("/></node>"))
    else:
        node = F.concat(F.lit("<node"), node_attrs, F.lit("/>"))
    nodes = vertices.select(
        F.lit(1).alias("section"), F.col("id").cast("bigint").alias("k1"),
        F.lit(0).cast("bigint").alias("k2"), node.alias("value"),
    )
    edge_id = F.monotonically_increasing_id()
    edge_label = F.coalesce(F.col("label").cast("string"), F.lit(""))
    edge = F.concat(
        F.lit("<edge"),
        _attr("id", edge_id.cast("string")),
        _attr("source", F.col("source").cast("string")),
        _attr("target", F.col("target").cast("string")),
        _attr("label", xml_escape(edge_label)),
        F.lit("/>"),
    )
    lines = edges.select(
        F.lit(3).alias("section"), F.col("source").cast("bigint").alias("k1"),
        edge_id.alias("k2"), edge.alias("value"),
    )
    (
        frame.unionByName(nodes)
        .unionByName(lines)
        .orderBy("section", "k1", "k2")
        .select("value")
        .write.mode("overwrite")
        .text(path)
    )


PARSED_SCHEMA = "kind STRING, id BIGINT, label STRING, source BIGINT, target BIGINT, weight DOUBLE"


def read_gexf_elements(spark, path: str) -> DataFrame:
    """Parse the node and edge elements of a document written by :func:`write_gexf`.

    Returns ``(kind, id, label, source, target, weight)``: nodes carry id and label, edges
    carry source, target and their label read as a number (null when empty).
    """
    text = spark.read.text(path)
    v = F.col("value")

    def attr(name: str) -> Column:
        return F.regexp_extract(v, f' {name}="([^"]*)"', 1)

    nodes = text.where(v.startswith("<node ")).select(
        F.lit("node").alias("kind"),
        attr("id").cast("bigint").alias("id"),
        xml_unescape(attr("label")).alias("label"),
        F.lit(None).cast("bigint").alias("source"),
        F.lit(None).cast("bigint").alias("target"),
        F.lit(None).cast("double").alias("weight"),
    )
    weight = xml_unescape(attr("label"))
    edges = text.where(v.startswith("<edge ")).select(
        F.lit("edge").alias("kind"),
        F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("label"),
        attr("source").cast("bigint").alias("source"),
        attr("target").cast("bigint").alias("target"),
        F.when(weight != "", weight.try_cast("double")).alias("weight"),
    )
    return nodes.unionByName(edges)
