"""Category offers against counting pairs of accounts one by one."""

from __future__ import annotations

import collections
import itertools
import random

from shoplens.plans import offers

CATEGORIES = [f"category {i}" for i in range(9)] + [None]


def shop(spark, seed: int, accounts: int = 60):
    """Made-up purchases; one category is in most of them, some rows repeat and some products are unknown."""
    draw = random.Random(seed)
    products = [(f"p{i}", CATEGORIES[i % len(CATEGORIES)]) for i in range(25)]
    orders, items = [], []
    for i in range(accounts * 2):
        orders.append((f"o{i}", f"c{draw.randrange(accounts)}"))
        items += [(f"o{i}", f"p{draw.choice([0, 0, 0, draw.randrange(28)])}") for _ in range(draw.randrange(4))]
    frames = [(orders + orders[:5], "order_id string, customer_id string"), (items + items[:5], "order_id string, product_id string"),
              (products, "product_id string, product_category_name string")]
    return orders, items, dict(products), [spark.createDataFrame(rows, fields) for rows, fields in frames]


def test_offers_equal_brute_force(spark):
    for seed in range(3):
        orders, items, category, frames = shop(spark, seed)
        buyer, sets = dict(orders), collections.defaultdict(set)
        for order, product in items:
            if category.get(product):
                sets[buyer[order]].add(category[product])
        together = collections.Counter(pair for s in sets.values() for pair in itertools.permutations(s, 2))
        audience, want = [f"c{i}" for i in range(0, 60, 2)], []
        for account in audience:
            own = sets.get(account, set())
            scores = {c: sum(together[b, c] for b in own) for c in CATEGORIES[:-1] if c not in own}
            ranked = sorted((-s, c) for c, s in scores.items() if s)
            want += [(account, i, c, -s) for i, (s, c) in enumerate(ranked[:3], 1)]
        asked = spark.createDataFrame([(a,) for a in audience * 2], "customer_id string")
        found = offers.category_offers(asked, offers.bought_categories(*frames))
        assert sorted(map(tuple, found.collect())) == sorted(want)


def test_nothing_to_offer(spark):
    *_, frames = shop(spark, 1)
    bought = offers.bought_categories(*frames)
    nobody = spark.createDataFrame([("unknown",)], "customer_id string")
    assert offers.category_offers(nobody, bought).count() == 0
    assert offers.category_offers(bought, bought.limit(0)).count() == 0
