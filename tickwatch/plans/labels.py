"""Coin labels (name and symbol). Both change over time, and several coins may share a symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_not_null
from tickwatch.functions.times import utc_date
from tickwatch.operators.components import with_component
from tickwatch.operators.groups import Groups
from tickwatch.operators.joins import lookup_join
from tickwatch.operators.ordered import with_previous, with_running_aggregates
from tickwatch.operators.summaries import highest, lowest, total
from tickwatch.session import checkpoint, materialize_scratch_table

DEFAULT_SYMBOL = "BTC"


def build_symbol_map(events: DataFrame) -> DataFrame:
    """Return the distinct combinations of coin id, name and symbol."""
    return events.select("id", "name", "symbol").distinct()


def with_display_symbol(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add `symbol`: the coin's minimum symbol across all events, falling back to its id."""
    symbols = (
        events.filter(all_not_null("id"))
        .groupBy("id")
        .agg(F.min("symbol").alias("symbol"))
    )
    fallback = F.col("id").cast("string")
    return lookup_join(df, symbols, ["id"]).withColumn(
        "symbol", F.coalesce("symbol", fallback)
    )


def find_coin(events: DataFrame, symbol: str | None = None) -> tuple[int, str] | None:
    """Return `(id, symbol)` for the lowest id that ever used `symbol`, or None if there is no match.

    If `symbol` is omitted, use `DEFAULT_SYMBOL` when present, otherwise the minimum symbol.
    """
    labels = events.select("id", "symbol").filter(all_not_null("id", "symbol"))
    if symbol is not None:
        labels = labels.filter(F.col("symbol") == symbol)
    return (
        labels.distinct()
        .orderBy(F.col("symbol") != DEFAULT_SYMBOL, "symbol", "id")
        .first()
    )


def _find_label_change_candidates(events: DataFrame) -> DataFrame:
    """Return the small subset of ticks at which a new label version could start.

    Nearly every coin has a single label per day, in which case only that day's first tick is needed.
    """
    day_keys = ["id", "day"]
    label_cols = ["symbol", "name"]
    labelled = events.filter(all_not_null("id", "event_ts", *label_cols)).select(
        "id", utc_date("event_ts").alias("day"), *label_cols, "event_ts"
    )
    first_seen = materialize_scratch_table(
        labelled.groupBy(*day_keys, *label_cols).agg(
            F.min("event_ts").alias("event_ts")
        )
    )
    multi_label_days = first_seen.groupBy(*day_keys).count().filter("count > 1")
    return first_seen.unionByName(
        lookup_join(labelled, multi_label_days, day_keys, "left_semi")
    )


def build_label_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of coin labels, with each `version` valid until the next starts."""
    labels = checkpoint(
        _find_label_change_candidates(events)
        .groupBy("id", F.col("event_ts").alias("valid_from"))
        .agg(F.min(F.struct("symbol", "name")).alias("label"))
    )
    coin_groups = Groups.measure(labels, "id")
    changes = (
        with_previous(labels, coin_groups, ["valid_from"], "label")
        .filter("label IS DISTINCT FROM previous_label")
        .drop("previous_label")
    )
    versions = with_running_aggregates(
        changes,
        coin_groups,
        ["valid_from"],
        before={"earlier": total(F.lit(1))},
        after={"valid_to": lowest("valid_from")},
    )
    return versions.selectExpr(
        "id",
        "int(earlier + 1) AS version",
        "label.name",
        "label.symbol",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def with_point_in_time_label(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the coin's `version`, `name` and `symbol` as of each row's `event_ts`."""
    versions = history.selectExpr(
        "id",
        "valid_from AS event_ts",
        "false AS _asks",
        "struct(version, name, symbol) AS _label",
    )
    timeline = df.withColumn("_asks", F.lit(True)).unionByName(
        versions, allowMissingColumns=True
    )
    labelled = with_running_aggregates(
        timeline,
        Groups.measure(timeline, "id"),
        order=["event_ts", "_asks"],
        before={"_valid": highest("_label")},
    )
    return labelled.filter("_asks").select(*df.columns, "_valid.*")


def find_linked_identities(events: DataFrame) -> DataFrame:
    """Assign each coin to a connected component of coins linked by shared symbols."""
    symbol = F.nullif("symbol", F.lit("")).alias("symbol")
    coin_symbols = checkpoint(
        events.filter(all_not_null("id")).select("id", symbol).distinct()
    )
    # Linking each coin to its symbol's minimum id yields the same components as linking all pairs.
    min_ids = (
        coin_symbols.filter(all_not_null("symbol"))
        .groupBy("symbol")
        .agg(F.min("id").alias("holder"))
    )
    joined = lookup_join(coin_symbols, min_ids, ["symbol"])
    vertices = joined.groupBy("id").agg(
        F.count_if(F.col("id") == F.col("holder")).alias("symbols")
    )
    edges = joined.filter(all_not_null("holder")).select("id", "holder")
    members = with_component(vertices, "id", edges, "group_id")
    component_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_coins"), F.sum("symbols").alias("group_symbols")
    )
    return lookup_join(members.select("id", "group_id"), component_sizes, ["group_id"])
