"""Clustering of cell towers into zones based on subscriber movement."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null
from cellmeter.operators.slices import BY_DAY, SliceConfig, with_neighbours
from cellmeter.workspace import materialize

MAX_MOVE_SECONDS = 30 * clock.MINUTE


def assign_tower_zones(
    events: DataFrame,
    max_move_seconds: int = MAX_MOVE_SECONDS,
    slicing: SliceConfig = BY_DAY,
) -> DataFrame:
    """Link each tower to the one it shares the most moves with; each connected component is a zone.

    A zone is identified by its smallest tower id. A tower without moves forms its own zone.
    """
    tower_events = events.where(
        all_not_null("msisdn", "timestamp", "cell_tower_id")
    ).select("msisdn", "timestamp", "event_id", F.col("cell_tower_id").alias("tower"))
    tower_roots = resolve_roots(
        _find_strongest_links(tower_events, max_move_seconds, slicing)
    )
    zones = tower_roots.groupBy("root").agg(
        F.min("tower").alias("zone_id"), F.count("*").alias("zone_size")
    )
    return tower_roots.join(zones, "root").select(
        F.col("tower").alias("cell_tower_id"), "zone_id", "zone_size"
    )


def _find_strongest_links(
    tower_events: DataFrame, max_move_seconds: int, slicing: SliceConfig
) -> DataFrame:
    """Find the ``partner`` that each ``tower`` shares the most moves with.

    Ties are broken by the smallest id. A tower without moves links to itself.
    """

    def build_origin_column(window: WindowSpec) -> dict[str, Column]:
        is_move = clock.within(
            F.lag("timestamp").over(window), "timestamp", max_move_seconds
        )
        return {
            "origin": F.when(is_move, F.lag("tower").over(window)).otherwise(
                F.col("tower")
            )
        }

    # An event that is not a move adds a zero-weight self-loop, so every tower has a link.
    tower_pair = F.array(F.least("tower", "origin"), F.greatest("tower", "origin"))
    return (
        with_neighbours(
            tower_events,
            ["msisdn"],
            build_origin_column,
            rows=1,
            seconds_back=max_move_seconds,
            slicing=slicing,
        )
        .groupBy(tower_pair.alias("pair"))
        .agg(F.count_if(F.col("tower") != F.col("origin")).alias("moves"))
        .select(F.explode(F.array("pair", F.reverse("pair"))).alias("way"), "moves")
        .select(
            F.col("way")[0].alias("tower"), F.col("way")[1].alias("partner"), "moves"
        )
        .groupBy("tower")
        .agg(F.min_by("partner", F.struct(-F.col("moves"), "partner")).alias("partner"))
    )


def resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``tower`` by following its ``partner`` links.

    Move counts are symmetric, so a chain of strongest links must end in a self-loop or in a mutually linked
    pair, whose smaller id is the root. Each pointer-jumping pass replaces a pointer with its target's
    pointer, so a chain of n towers takes about log2(n) passes.
    """
    links = materialize(links, "tower-links")
    partner_links = links.select(
        F.col("tower").alias("partner"), F.col("partner").alias("answer")
    )
    is_mutual = F.col("answer") == F.col("tower")
    pointers = links.join(partner_links, "partner").select(
        "tower",
        F.when(is_mutual, F.least("tower", "partner"))
        .otherwise(F.col("answer"))
        .alias("root"),
        is_mutual.alias("arrived"),
    )
    while True:
        pointers = materialize(pointers, "tower-pointers")
        if pointers.where(~F.col("arrived")).isEmpty():
            return pointers.drop("arrived")
        pointers = _jump_pointers(_jump_pointers(pointers))


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    targets = pointers.withColumnRenamed("tower", "via")
    return (
        pointers.select("tower", F.col("root").alias("via"))
        .join(targets, "via")
        .drop("via")
    )
