"""The hero co-appearance graph: adjacency export, degrees, separation and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.graph import adjacency_sets, bfs_distances, connected_groups, influence, node_degree, triangle_counts
from rivulet.session import work_dir
from rivulet.sinks.files import write_single_csv
from rivulet.sources.files import scan_csv_header
from rivulet.sources.tables import read_table


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hero_edges")


def hero_adjacency_export_to(spark: SparkSession, edges: DataFrame, target: str) -> DataFrame:
    """Distinct out-neighbours per hero joined with ',', written as one headed CSV file, read back."""
    lists = adjacency_sets(edges, "hero1", "hero2", "hero", "neighbours")
    out = lists.select("hero", F.concat_ws(",", "neighbours").alias("connection"))
    write_single_csv(out, target, header=True)
    return scan_csv_header(spark, target)


def hero_adjacency_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct out-neighbours per hero, joined with ',', as one headed CSV file read back."""
    return hero_adjacency_export_to(spark, _edges(spark, base_dir), f"{work_dir(spark, 'hero_adjacency_export')}/csv")


HERO_ADJACENCY_EXPORT_SQL = """
SELECT hero1 AS hero, array_to_string(list(DISTINCT hero2 ORDER BY hero2), ',') AS connection FROM hero_edges GROUP BY hero1
"""


def hero_degree_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heroes by number of distinct out-neighbours, most first, then name."""
    degrees = node_degree(_edges(spark, base_dir), "hero1", "hero2", "hero", "connection_size")
    return degrees.orderBy(F.col("connection_size").desc(), F.col("hero").asc())


HERO_DEGREE_RANKING_SQL = """
SELECT hero1 AS hero, count(DISTINCT hero2)::BIGINT AS connection_size FROM hero_edges GROUP BY hero1
"""

SEPARATION_SOURCE = "CAPTAIN ORBIT"


def hero_separation_degrees(spark: SparkSession, base_dir: str, source: str = SEPARATION_SOURCE) -> DataFrame:
    """Links on a shortest path from the source hero to every hero reachable from it."""
    return bfs_distances(_edges(spark, base_dir), "hero1", "hero2", source, "hero", "degree")


HERO_SEPARATION_DEGREES_SQL = f"""
WITH RECURSIVE links AS (
  SELECT hero1 AS a, hero2 AS b FROM hero_edges UNION SELECT hero2, hero1 FROM hero_edges),
walk(hero, degree) AS (
  SELECT '{SEPARATION_SOURCE}', 0 WHERE EXISTS (SELECT 1 FROM links WHERE a = '{SEPARATION_SOURCE}')
  UNION
  SELECT l.b, w.degree + 1 FROM walk w JOIN links l ON l.a = w.hero WHERE w.degree < 64)
SELECT hero, min(degree)::INTEGER AS degree FROM walk GROUP BY hero
"""


def hero_connected_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hero with the smallest name in its connected group."""
    return connected_groups(_edges(spark, base_dir), "hero1", "hero2", "hero", "group_id")


HERO_CONNECTED_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT hero1 AS a, hero2 AS b FROM hero_edges UNION SELECT hero2, hero1 FROM hero_edges),
nodes AS (SELECT a AS hero FROM links UNION SELECT b FROM links),
reach(hero, other) AS (
  SELECT hero, hero FROM nodes
  UNION
  SELECT r.hero, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT hero, min(other) AS group_id FROM reach GROUP BY hero
"""


def _all_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main and the side links together."""
    return _edges(spark, base_dir).select("hero1", "hero2").unionByName(read_table(spark, base_dir, "hero_side_edges").select("hero1", "hero2"))


def hero_group_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heroes per connected group over the main and the side links together, largest group first."""
    groups = connected_groups(_all_links(spark, base_dir), "hero1", "hero2", "hero", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("heroes"))
    return sizes.orderBy(F.col("heroes").desc(), F.col("group_id"))


def hero_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of influence per hero, where a link from an influential hero weighs more (PageRank)."""
    return influence(_edges(spark, base_dir), "hero1", "hero2", "hero", "influence")


def hero_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hero, the triangles it belongs to and the share of its neighbours who know each other."""
    return triangle_counts(_all_links(spark, base_dir), "hero1", "hero2", "hero")


HERO_TRIANGLES_SQL = """
WITH edges AS (SELECT hero1, hero2 FROM hero_edges UNION ALL SELECT hero1, hero2 FROM hero_side_edges),
links AS (SELECT hero1 AS a, hero2 AS b FROM edges WHERE hero1 != hero2 UNION SELECT hero2, hero1 FROM edges WHERE hero1 != hero2),
closed AS (
  SELECT x.a AS hero, count(*) AS n FROM links x JOIN links y ON x.a = y.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY 1),
degrees AS (SELECT a AS hero, count(*) AS n FROM links GROUP BY 1)
SELECT h.hero, coalesce(d.n, 0)::BIGINT AS neighbours, coalesce(c.n, 0)::BIGINT AS triangles,
       CASE WHEN d.n >= 2 THEN 2 * coalesce(c.n, 0)::DOUBLE / (d.n * (d.n - 1)) END AS clustering
FROM (SELECT hero1 AS hero FROM edges UNION SELECT hero2 FROM edges) h LEFT JOIN closed c USING (hero) LEFT JOIN degrees d USING (hero)
"""
