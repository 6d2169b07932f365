"""Cluster movies and titles that are connected through shared names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from filmloom.loads.title_dump import extract_film_fields
from filmloom.operators.components import connected_components
from filmloom.operators.joins import spread_join
from filmloom.operators.skew import with_key_totals
from filmloom.storage.scratch import materialize


def find_alias_clusters(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each stored movie and dump film with its cluster's minimum record key and size.

    Graph nodes are names, so records that merely share a name add no edges. A title with several
    names links them to its anchor, the name that sorts first. Each record is assigned to the
    connected component of its anchor.
    """
    films = extract_film_fields(lines).filter("tconst IS NOT NULL")
    names = films.selectExpr(
        "tconst", "explode(array(primary_title, original_title)) AS name"
    )
    names = materialize(names.distinct())
    names_with_anchor = materialize(
        with_key_totals(names, "tconst", anchor=F.min("name"))
    )
    components = connected_components(
        names_with_anchor.selectExpr("name AS a", "anchor AS b")
    )

    titles = names_with_anchor.filter("name <=> anchor").selectExpr(
        "'title:' || tconst", "anchor"
    )
    records = titles.union(
        movies.selectExpr("'movie:' || movie_id", "nullif(title, '')")
    )
    with_components = spread_join(
        records.toDF("record_key", "node"),
        components,
        ["node"],
        "left",
        left_id=["record_key"],
    )
    # Unnamed records form singleton clusters. The suffix stops names colliding with record keys.
    cluster_expr = (
        "coalesce(coalesce(component, node) || '+', record_key || '-') AS cluster"
    )
    members = materialize(with_components.selectExpr("record_key", cluster_expr))
    aggregates = {"cluster_key": F.min("record_key"), "cluster_size": count("*")}
    return with_key_totals(members, "cluster", **aggregates).drop("cluster")
