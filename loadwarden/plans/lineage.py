"""How tables feed each other through loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    transform,
    try_element_at,
    when,
)

from loadwarden.catalog.snapshot import CatalogSnapshot, address
from loadwarden.functions.audit import names_audit_column
from loadwarden.functions.logs import ERROR, is_event
from loadwarden.functions.names import (
    fold,
    is_quoted_name,
    split_qualified_name,
    qualified_name,
)
from loadwarden.functions.times import is_since_week_start
from loadwarden.monitoring.messages import parse_load_reports
from loadwarden.operators.graph import (
    compute_longest_paths,
    drop_root_edges,
    shortest_paths,
)
from loadwarden.operators.joins import make_fan_out_join, anti_join, lookup, semi_join
from loadwarden.operators.numbering import IdMapping
from loadwarden.plans.column_lists import pair_columns_by_position
from loadwarden.plans.requests import MIRROR, resolved_source_address, target_address
from loadwarden.scratch import condensed, gather, materialize


def feeds(requests: DataFrame) -> DataFrame:
    """The load graph: the addresses of each ``source`` and a ``target`` that some request fills from it."""
    return materialize(
        requests.select(
            resolved_source_address().alias("source"), target_address().alias("target")
        ).distinct()
    )


def compute_load_waves(requests: DataFrame) -> DataFrame:
    """Each table's ``wave``, which is later than those of all its sources.

    A table on a cycle, or fed from one, cannot be ordered and is ``blocked``.
    """
    return compute_longest_paths(feeds(requests)).select(
        "node.*", col("hops").alias("wave"), col("hops").isNull().alias("blocked")
    )


def _trace_from_origins(edges: DataFrame, numbered: bool = False) -> DataFrame:
    """Each fed ``node`` with every unfed ``origin`` that reaches it, and the fewest ``hops``."""
    sources = edges.select(col("source").alias("node")).distinct()
    unfed = anti_join(sources, edges.select(col("target").alias("node")), "node")
    return shortest_paths(
        edges, unfed.withColumn("origin", col("node")), numbered
    ).filter(col("hops") > 0)


def _flatten_lineage(reached: DataFrame) -> DataFrame:
    """The fields of each ``node`` and ``origin`` as columns, and the ``hops``."""
    origin = [
        col("origin")[name].alias(f"origin_{name.removesuffix('_name')}")
        for name in reached.schema["origin"].dataType.names
    ]
    return reached.select("node.*", *origin, "hops")


def find_table_origins(requests: DataFrame) -> DataFrame:
    """Each loaded table with every unfed table that its data comes from, and the fewest loads between."""
    return _flatten_lineage(_trace_from_origins(feeds(requests)))


@condensed
def column_origins(requests: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    """``origins`` for columns.

    A load feeds the columns that its lists pair. A mirror feeds each business column of its source to the column
    of the same name. Those are the ones that the catalog lists, and all that are loaded or mirrored into the source.
    """
    sides = [
        resolved_source_address().alias("source"),
        target_address().alias("target"),
    ]
    paired = ["source_column", "target_column"]
    loaded = materialize(
        pair_columns_by_position(requests)
        .select(*sides, *(fold(name).alias(name) for name in paired))
        .filter((col("source_column") != "") & (col("target_column") != ""))
        .withColumn("is_business", ~names_audit_column("target_column"))
    )
    mirrors = requests.filter(col("kind") == MIRROR).select(*sides)
    listed = snapshot.columns_at(mirrors.select("source")).select(
        "address", "column_name"
    )
    listed = materialize(listed.filter(~names_audit_column("column_name")))

    # A column has four names. The search carries one number instead, made of its table's and its own name's.
    tables = IdMapping(requests.select(explode(array(*sides))))
    names = IdMapping(
        listed.select("column_name").union(loaded.select(explode(array(*paired))))
    )
    loaded = materialize(
        names.encode(tables.encode(loaded, "source", "target"), *paired)
    )
    listed = names.encode(tables.encode(listed, "address"), "column_name")
    mirrored = _propagate_mirror_columns(
        materialize(tables.encode(mirrors, "source", "target").distinct()),
        materialize(
            listed.union(loaded.filter("is_business").select("target", "target_column"))
        ),
    )
    pairs = loaded.drop("is_business").union(mirrored.select("*", "column"))
    nodes = [
        (col(side) * names.limit + col(f"{side}_column")).alias(side)
        for side in ("source", "target")
    ]
    reached = _trace_from_origins(
        materialize(pairs.select(*nodes).distinct()), numbered=True
    )
    return _flatten_lineage(_with_names(reached, tables, names))


def _propagate_mirror_columns(mirrors: DataFrame, held: DataFrame) -> DataFrame:
    """Each mirror with every ``column`` that it carries, given the pairs of a table and a column ``held`` at first."""
    through_mirrors = make_fan_out_join(mirrors, "source")

    def carried(columns: DataFrame) -> DataFrame:
        return through_mirrors(columns.toDF("source", "column").distinct()).select(
            "source", "target", "column"
        )

    # Once stored, a pass's few rows are known to be small. They are then broadcast, and ``known`` is only scanned.
    def further(newest: DataFrame, known: DataFrame) -> DataFrame:
        found = materialize(carried(newest.select("target", "column")))
        return anti_join(
            found, lookup(known, found, found.columns, "left_semi"), found.columns
        )

    return gather(carried(held), further)


def _with_names(reached: DataFrame, tables: IdMapping, names: IdMapping) -> DataFrame:
    """Turn the number of each ``node`` and ``origin`` back into its table's address with a ``column_name``."""
    roles = {"origin": "origin_column", "node": "node_column"}
    for role, own in roles.items():
        reached = reached.withColumns(
            {role: expr(f"{role} DIV {names.limit}"), own: col(role) % names.limit}
        )
    named = tables.decode(names.decode(reached, *roles.values()), *roles)
    return named.withColumns(
        {
            role: col(role).withField("column_name", col(own))
            for role, own in roles.items()
        }
    )


def find_stale_targets(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Targets with a source that was reloaded after them, by the load reports in the message log.

    A report names its table by its last three parts, since a server is only a route. One that gives no database
    counts for the target of that schema and name if there is exactly one, and otherwise for none. ``loaded_at`` is
    null for a target that never reported a load. No run need have failed for this.
    """
    edges = feeds(requests)
    last_loads = materialize(
        _get_last_load_times(messages, edges.select("target").distinct())
    )
    for side in ("source", "target"):
        edges = lookup(edges, last_loads.toDF(side, f"{side}_loaded_at"), side)
    source_loaded = col("source_loaded_at")
    target_loaded = col("target_loaded_at")
    return (
        edges.filter(
            source_loaded.isNotNull()
            & (target_loaded.isNull() | (source_loaded > target_loaded))
        )
        .groupBy("target", target_loaded.alias("loaded_at"))
        .agg(
            count("*").alias("newer_sources"),
            F.max(source_loaded).alias("newest_source_load"),
        )
        .select("target.*", "loaded_at", "newer_sources", "newest_source_load")
    )


def _get_last_load_times(messages: DataFrame, targets: DataFrame) -> DataFrame:
    """The address of each table that reported a load, and when it last did."""
    in_database = ["schema_name", "object_name"]
    parts = {
        name: try_element_at("parts", lit(place))
        for place, name in enumerate(["given", *in_database], -3)
    }
    reports = (
        parse_load_reports(messages)
        .groupBy("table_name")
        .agg(F.max("message_time").alias("at"))
        .filter(is_quoted_name("table_name"))
        .withColumn("parts", transform(split_qualified_name("table_name"), fold))
        .withColumns(parts)
    )
    only_database = when(count("*") == 1, F.max("database_name")).alias("only")
    located = lookup(
        reports,
        targets.select("target.*").groupBy(in_database).agg(only_database),
        in_database,
    )
    table = address(coalesce("given", "only"), *in_database).alias("table")
    return located.groupBy(table).agg(F.max("at").alias("at"))


def _quote_address(address: str) -> Column:
    """An address as log messages spell it, in lower case."""
    return qualified_name(
        f"{address}.database_name", f"{address}.schema_name", f"{address}.object_name"
    )


def find_tables_downstream_of_errors(
    requests: DataFrame, messages: DataFrame, now: datetime | None = None
) -> DataFrame:
    """The targets named in an error this week and all tables fed from them, with the fewest loads between."""
    edges = feeds(requests)
    errors = messages.filter(
        is_event(ERROR) & is_since_week_start("message_time", now or datetime.now())
    )
    named = errors.select(
        lower(regexp_extract("message", r"(?s)\A[^\[]*+(\[.*\])", 1)).alias("quoted")
    )
    targets = edges.select(
        col("target").alias("node"), _quote_address("target").alias("quoted")
    ).distinct()
    hit = semi_join(targets, named, "quoted").select("node", lit(0).alias("origin"))
    return shortest_paths(drop_root_edges(edges), hit).select("node.*", "hops")
