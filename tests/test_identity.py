"""Test identity clusters against a brute-force pairwise comparison of roster rows."""

import random

from gradeloom.operators.identity import IDENTIFIERS
from gradeloom.plans.data_quality import identity_clusters
from tests.support.odd_records import generate_edge_case_records
from tests.support.tables import assert_same_rows, collect_rows, write_tables


def shares_identifier(left: dict, right: dict) -> bool:
    return any(
        left.get(name) is not None and left[name] == right.get(name)
        for name in IDENTIFIERS
    )


def find_clusters_brute_force(roster: list[dict]) -> list[dict]:
    remaining = sorted(roster, key=lambda row: (row["course_id"], row["row_no"]))
    clustered_rows = []
    while remaining:
        cluster = [remaining.pop(0)]
        for member in cluster:
            cluster += [row for row in remaining if shares_identifier(member, row)]
            remaining = [row for row in remaining if not shares_identifier(member, row)]
        summary = {f"root_{name}": cluster[0][name] for name in ("course_id", "row_no")}
        summary["cluster_rows"] = len(cluster)
        for name, count_column in IDENTIFIERS.items():
            summary[count_column] = len({row.get(name) for row in cluster} - {None})
        for row in cluster:
            clustered_rows.append(
                {"course_id": row["course_id"], "row_no": row["row_no"]} | summary
            )
    return clustered_rows


def test_clusters_match_brute_force_for_chains_stars_and_singletons(spark, tmp_path):
    rng = random.Random(0)
    chain = [{"user_id": f"c{n // 2}", "email": f"c{(n + 1) // 2}"} for n in range(200)]
    hub = [{"user_id": f"h{n}", "student_num": 0} for n in range(60)]
    spokes = [{"user_id": f"h{n}", "email": f"h{n}"} for n in range(60)]
    random_graph = [
        {"user_id": f"t{rng.randrange(400)}", "email": f"t{rng.randrange(400)}"}
        | {"student_num": rng.randrange(100, 500)}
        for _ in range(200)
    ]
    singletons = [{}, {}, {"user_id": "7"}, {"email": "7"}, {"student_num": 7}]
    identities = chain + hub + spokes + random_graph + singletons
    rng.shuffle(identities)
    roster = [
        {"course_id": 100 + n % 5, "row_no": n} | row
        for n, row in enumerate(identities)
    ]
    roster += generate_edge_case_records()["roster"]

    clusters_df = identity_clusters(spark, write_tables(tmp_path, roster=roster))

    assert_same_rows(collect_rows(clusters_df), find_clusters_brute_force(roster))
