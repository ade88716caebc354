"""DataFrame transformations.

The operators share four schemas, each of which may include additional columns:

* baskets: ``items array<string>``, one row per basket. Null arrays and null items are ignored.
* counts: ``item_a, item_b, cnt``, one row per pair, with ``item_a < item_b`` by code point.
* stripes: ``item, stripe map<string, bigint>``, an item and the co-occurring items that sort after it.
* lists: ``item, rank, neighbor, cnt``, each item's top-ranked neighbors.
"""
