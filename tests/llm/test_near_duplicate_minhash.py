"""MinHash near duplicates against a comparison of all pairs."""

import random

from tallyhouse.llm.tensored_minhash import near_duplicate_components, stars_of_leaders, unsettled_stars

SCHEMA = "doc_id bigint, text string, n_shingles string, set_id string"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words)} if len(words) == 1 else set(zip(words, words[1:]))


def expected(rows):
    sets = [(doc_id, shingles(text)) for doc_id, text, *_ in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(sets[k][0] for k, h in enumerate(group) if h == g) for g in set(group)}
    return sorted((doc_id, len(s), least[g], doc_id == least[g]) for (doc_id, s), g in zip(sets, group))


def found(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in near_duplicate_components(docs).collect())


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(12):
        text = rng.choices(words, k=rng.randint(1, 90))
        for _ in range(rng.randint(1, 9)):
            copy = [rng.choice(words) if rng.random() < 0.04 else w for w in text]
            rows.append((len(rows) * 7 % 101, " ".join(copy).upper() if family % 3 else "\n".join(copy), "x", "y"))
    rows += [(500, None, "x", None), (501, "", None, "y"), (502, " \t\n", "x", "y"), (503, "one", "x", "y"), (504, "ONE ", "x", "y")]
    rows += [rows[0], rows[0], (505, "long " * 50_000, "x", "y"), (506, "long " * 70_000, "x", "y")]
    assert found(spark, rows) == expected(rows)


def test_a_chain_of_changes_is_one_component(spark):
    """Each text is near the next one only, so no single text links with all others."""
    words = [f"w{i}" for i in range(160)]
    rows = [(i, " ".join(words[4 * i : 4 * i + 60]), "", "") for i in range(20)]
    assert {r[2] for r in found(spark, rows)} == {0}


def test_empty_table(spark):
    assert found(spark, []) == []


def test_a_set_that_shares_many_buckets_with_a_leader_is_looked_at_once(spark):
    rows = [(bucket, set_id, 1, 6) for bucket in range(50) for set_id in range(1, 7)]
    met = spark.createDataFrame([*rows, (50, 9, 8, 2), (50, 8, 8, 2)], "bucket bigint, set_id bigint, leader bigint, size bigint")
    stars = stars_of_leaders(met)
    assert sorted(stars.collect()) == [*((a, 1, True) for a in range(2, 7)), (9, 8, False)]
    joined = spark.createDataFrame([(i, 1) for i in range(1, 6)], "set_id bigint, component bigint")
    assert sorted(unsettled_stars(stars, joined).collect()) == [(a, 1) for a in range(2, 7)]
    assert unsettled_stars(stars, joined.union(spark.createDataFrame([(6, 1)], joined.schema))).isEmpty()
