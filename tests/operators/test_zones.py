import collections
import itertools
import random

from cellmeter.operators import zones
from cellmeter.operators.slices import SliceConfig, assign_slices
from tests.builders import at, event, make_events_df
from tests.compare import values


def make_movement_events(moves: list[tuple[int, int]]) -> list[dict]:
    """Build two events for each move between towers, using a different subscriber for each move."""
    return [
        event(time, msisdn=f"{index}", cell_tower_id=tower)
        for index, move in enumerate(moves)
        for time, tower in zip(("23:45", "2025-03-02T00:15"), move, strict=True)
    ]


def reference_zones(moves: list[tuple[int, int]]) -> list[tuple]:
    neighbor_counts = collections.defaultdict(collections.Counter)
    for src, dst in moves:
        if src != dst:
            neighbor_counts[src][dst] += 1
            neighbor_counts[dst][src] += 1
    zone_by_tower = {tower: {tower} for move in moves for tower in move}
    for tower, counts in neighbor_counts.items():
        merged = (
            zone_by_tower[tower] | zone_by_tower[max(sorted(counts), key=counts.get)]
        )
        zone_by_tower |= dict.fromkeys(merged, merged)
    return sorted(
        (tower, min(zone), len(zone)) for tower, zone in zone_by_tower.items()
    )


def test_zones_match_connected_components_reference():
    rng = random.Random(0)
    moves = [
        (tower, tower + rng.randrange(-4, 5))
        for tower in rng.choices(range(-20, 200), k=700)
    ]
    assert values(
        zones.assign_tower_zones(make_events_df(*make_movement_events(moves)))
    ) == reference_zones(moves)


def test_zones_match_reference_when_hot_key_is_split():
    rng = random.Random(0)
    slicing = SliceConfig(piece_rows=1)
    random_walk = list(itertools.accumulate(rng.randrange(-4, 5) for _ in range(900)))
    events_df = make_events_df(
        *(
            event(at("10:00", seconds=step // 2), cell_tower_id=tower)
            for step, tower in enumerate(random_walk)
        )
    )
    assert values(
        assign_slices(events_df, ["msisdn"], slicing).select("is_crowded").distinct()
    ) == [(True,)]
    assert values(
        zones.assign_tower_zones(events_df, slicing=slicing)
    ) == reference_zones(list(itertools.pairwise(random_walk)))


def test_long_tower_chain_forms_single_zone():
    chain = [(tower, tower + 1) for tower in range(999)]
    assert values(
        zones.assign_tower_zones(make_events_df(*make_movement_events(chain)))
    ) == [(tower, 0, 1000) for tower in range(1000)]


def test_tower_change_beyond_max_time_gap_does_not_link_towers():
    observations = [("10:00", 1), ("10:15", None), ("10:30:00.000001", 2), (None, 3)]
    events_df = make_events_df(
        *(event(time, cell_tower_id=tower) for time, tower in observations)
    )
    assert values(zones.assign_tower_zones(events_df)) == [(1, 1, 1), (2, 2, 1)]
