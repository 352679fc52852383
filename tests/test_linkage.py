import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from homeledger.plans.linkage import (agreeing_pairs, agreement_patterns, compare, learn_weights, name_words, near_names,
                                      probable_duplicate_buyers)

COLUMNS = "buyer_id bigint, name string, email string, budget double, preferred_neighborhood_id bigint"


def people(count, seed=5):
    """Made-up buyers for these tests, no two of them the same person."""
    rng = random.Random(seed)
    part = lambda: "".join(rng.choice(["ba", "ro", "mi", "ten", "sul", "ka"]) for _ in range(3)).title()
    return [(i, f"{part()} {part()}", f"b{i}@mail.example", 1000.0 * rng.randint(100, 900), rng.randint(1, 60))
            for i in range(1, count + 1)]


def found(spark, rows, **kw):
    return {tuple(r)[:2] for r in probable_duplicate_buyers(spark.createDataFrame(rows, COLUMNS), **kw).collect()}


def test_misspelt_registrations_are_linked_whatever_their_ids(spark):
    rows = people(2000)
    planted = []
    for i, change in enumerate([lambda n: n[:-1], lambda n: n[0] + n[2] + n[1] + n[3:], lambda n: " ".join(reversed(n.upper().split())),
                                lambda n: n.replace(n[4], "x", 1)] * 10):
        _, name, _, budget, home = rows[i * 7]
        planted.append((5000 + i, change(name), f"again{i}@mail.example", budget, None if i % 10 == 9 else home))
    odd = [(9001, None, "n@mail.example", 1000.0, 1), (9002, " - ", None, None, None), (9003, "Li", None, None, 3)]
    pairs = found(spark, rows + planted + odd)
    wanted = {(i * 7 + 1, 5000 + i) for i in range(40)}
    assert len(pairs & wanted) >= 38 and len(pairs - wanted) <= 2
    # Other ids, in another order: the same people are linked.
    renumbered = found(spark, [(20000 - r[0], *r[1:]) for r in rows + planted + odd])
    assert renumbered == {tuple(sorted((20000 - a, 20000 - b))) for a, b in pairs}


def test_same_email_and_different_people_are_left_out(spark):
    rows = people(1000)
    twin = (3000, rows[0][1], rows[0][2], rows[0][3], rows[0][4])
    assert len(found(spark, rows + [twin])) <= 1 and (1, 3000) not in found(spark, rows + [twin])
    assert found(spark, []) == set()


def test_a_name_that_thousands_share_still_links_its_twins(spark):
    rows = people(600) + [(10000 + i, "Ana Silva", f"a{i}@mail.example", 1000.0 * i, i % 50) for i in range(600)]
    rows += [(20000 + i, "Silva Anna", f"c{i}@mail.example", 1000.0 * i, i % 50) for i in range(0, 600, 10)]
    # 30 registrations that agree on everything are chained to the first.
    rows += [(30000 + i, "Ana Silva", f"d{i}@mail.example", 999000.0, 7) for i in range(30)]
    pairs = found(spark, rows, most=20)
    assert {(10000 + i, 20000 + i) for i in range(0, 600, 10)} <= pairs
    assert {(30000, 30000 + i) for i in range(1, 30)} <= pairs
    assert not any(30000 < a for a, _ in pairs)


def test_pairs_that_agree_on_nothing_but_a_common_name_are_counted_and_not_listed(spark):
    # Made up: three names that 60 buyers share, hardly any of whom agree on more.
    names = ["Ana Silva", "Silva Anna", "Rui Costa"]
    rows = [(i, names[i % 3], f"m{i // 2}@mail.example" if i < 10 else None, None if i % 7 == 0 else float(i // 2 * 2),
             None if i % 5 == 0 else i) for i in range(60)]
    people = spark.createDataFrame(rows, COLUMNS).withColumn("words", name_words(F.col("name"))).drop("name")
    near, groups = near_names(people, 200)
    compared = compare(agreeing_pairs(people, groups, 200), people)
    assert 0 < compared.count() < 60
    same = lambda a, b: None if a is None or b is None else a == b
    wanted = Counter()
    for (_, n, e, *x), (_, m, f, *y) in itertools.combinations(rows, 2):
        if ("Costa" in n) == ("Costa" in m) and not same(e, f):
            wanted[n == m, *map(same, x, y)] += 1
    assert agreement_patterns(compared, people, near) == wanted


def test_agreement_by_chance_is_no_evidence():
    weights = learn_weights({(True, True, True): 50, (True, False, False): 900, (False, False, True): 40}, [None, 0.001, 0.02])
    assert weights[True, True, True] > 0.99 > 0.05 > weights[True, False, False]
    assert weights[True, True, None] > 0.9
    assert all(0 <= w <= 1 for w in learn_weights({}, [None, 0.5, 0.5]).values())
