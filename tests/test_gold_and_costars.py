"""Gold tables and co-star distances on the small made-up catalog and on chains of films."""

from collections import defaultdict

from cinesql.plans import costars
from cinesql.plans.costars import costar_degrees
from cinesql.plans.gold_tables import build_gold_careers, build_gold_films
from tests.test_expected_rows import catalog


def test_gold_films(spark, catalog, tmp_path):
    got = {r.movie_id: tuple(r)[4:] for r in build_gold_films(spark, catalog, str(tmp_path / "films")).collect()}
    assert got == {
        1: (["Comedy"], [20], ["Dee Oak"], 3, 6), 2: (["Action"], [21], ["Eve Fir"], 2, 2), 3: (["Comedy"], [], [], 0, 0),
        4: (["Comedy"], [], [], 0, 0), 5: ([], [], [], 0, 0)}


def test_gold_careers(spark, catalog, tmp_path):
    got = {(r.kind, r.person_id): tuple(r)[3:] for r in build_gold_careers(spark, catalog, str(tmp_path / "careers")).collect()}
    assert got == {
        # Two genres with one film each: the first by code point is the main one.
        ("actor", 10): (2, 1990, 1990, 6.0, "Action"), ("actor", 11): (1, 1990, 1990, 8.0, "Comedy"),
        ("actor", 12): (1, 1990, 1990, 4.0, "Action"), ("actor", 13): (1, 1990, 1990, 8.0, "Comedy"),
        ("director", 20): (1, 1990, 1990, 8.0, "Comedy"), ("director", 21): (1, 1990, 1990, 4.0, "Action")}
    again = build_gold_careers(spark, catalog, str(tmp_path / "careers"))
    assert again.count() == len(got)


def distances(actors, roles, ignored, start=None):
    """Breadth-first search over sets."""
    films, casts = defaultdict(set), defaultdict(set)
    for actor, film in roles:
        if actor in actors and actor not in ignored and film is not None:
            films[actor].add(film)
            casts[film].add(actor)
    start = start or min(films, key=lambda a: (-len(films[a]), a))
    found, edge = {start: 0}, [start]
    for actor in edge:
        for other in {o for film in films[actor] for o in casts[film]}:
            if other not in found:
                found[other] = found[actor] + 1
                edge.append(other)
    return {a: found.get(a) for a in actors if a not in ignored}


def test_costar_degrees_equal_a_plain_search(spark, tmp_path):
    actors = {i: "Assorted Performers" if i == 1 else None if i == 2 else f"A {i}" for i in range(1, 120)}
    roles = [(a, film) for a in actors if a % 40 for film in (a, a + 1)]
    roles += [(1, film) for film in range(120)] + [(None, 5), (999, 5), (999, 90), (7, None), (8, None)]
    roles += [(a, 60) for a in range(50, 80)]  # one film with a large cast
    spark.createDataFrame(list(actors.items()), "id long, full_name string").write.parquet(f"{tmp_path}/actors.parquet")
    spark.createDataFrame(roles, "actor_id long, movie_id long").write.parquet(f"{tmp_path}/movie_roles.parquet")
    got = {r.actor_id: r.degrees for r in costar_degrees(spark, str(tmp_path)).collect()}
    assert got == distances(actors, roles, {1})
    assert max(d for d in got.values() if d is not None) > 3 and None in got.values()
    got = {r.actor_id: r.degrees for r in costar_degrees(spark, str(tmp_path), start=5, ignored=[3]).collect()}
    assert got == distances(actors, roles, {3}, 5)


def test_links_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(costars, "ROWS_PER_TASK", 10)
    links = spark.range(0, 100, 1, 1).selectExpr("id % 40 AS actor_id", "id % 20 AS movie_id")
    found = costars.distinct_links(links)
    assert found.rdd.getNumPartitions() == 11
    assert sorted(tuple(r) for r in found.collect()) == [(i, i % 20) for i in range(40)]
