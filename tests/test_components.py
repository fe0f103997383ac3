import random

import pytest

from tests.support import rows_of, source, table
from wardbook.etl.identity import resolve_patient_identities
from wardbook.operators.components import find_connected_components
from wardbook.schemas import PATIENTS


def brute_force(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[dst], components[src]))
    return sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_components_match_brute_force_on_chains_cycles_and_random_edges(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(-100, 100)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges += [(5000, 5000), (6000, 6001), (6001, 6000)]
    assert rows_of(
        find_connected_components(table(spark, "a long, b long", edges))
    ) == brute_force(edges)


@pytest.mark.usefixtures("nothing_is_small")
def test_star_graph_with_mid_range_hub_resolves_to_min_id(spark):
    edges = [(1500, n) for n in range(3000)]
    components_df = find_connected_components(table(spark, "a long, b long", edges))
    assert rows_of(components_df) == [(n, 0) for n in range(1, 3000)]


def test_patient_ids_are_linked_across_all_record_versions(spark):
    # Synthetic patient records.
    patients = [
        (9, " ANA vek", "1990-05-17", "F"),
        (4, "Ana Vek", "05/17/1990", None),
        (4, "Ana Kral", "1990-05-17", "F"),
        (7, "ana kral", "1990-05-17", "F"),
        (1, "Ana Kral", "1990-05-18", "F"),
        (2, " ", "1990-05-17", "F"),
        (3, "", "1990-05-17", "F"),
        (5, "Bo", "invalid_date", "M"),
        (6, "Bo", "invalid_date", "M"),
    ]
    identities = rows_of(resolve_patient_identities(source(spark, PATIENTS, patients)))
    assert identities == sorted(
        [(n, 4, 3) for n in (4, 7, 9)] + [(n, n, 1) for n in (1, 2, 3, 5, 6)]
    )
