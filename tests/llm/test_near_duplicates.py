"""Fingerprints and groups against brute force over all pairs."""

import random

import xxhash
from made_texts import prose, table
from ordercube.llm import near_duplicates as nd


def plain_fingerprint(text, n=3):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
             .translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius=3):
    """Smallest index reachable from each value."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            low = min(group[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= radius)
            changed |= low < group[i]
            group[i] = min(low, group[i])
    return group


def test_groups_equal_brute_force(spark, odd_texts):
    texts = odd_texts + [prose(i, 200) + " tail" * (j % 3) for i in range(20, 26) for j in range(4)]
    got = {r["doc_id"]: r for r in nd.near_duplicate_groups(table(spark, texts)).collect()}
    values = [plain_fingerprint(t or "") for t in texts]
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == values
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_groups(values)


def test_chains_and_crowded_shards(spark):
    """Chains of close fingerprints stay joined, also where shards are too full for a tree."""
    draw = random.Random(5)
    values = []
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(12):
            values.append(value)
            for _ in range(draw.choice([1, 3, 4])):
                value ^= 1 << draw.randrange(64)
    # A dense spot: these differ in 26 neighbouring bits only.
    spot = draw.getrandbits(64) >> 26 << 26
    values = list(dict.fromkeys(values + [spot | draw.getrandbits(26) for _ in range(300)]))
    table_ = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    expected = plain_groups(values)
    for tree_size in (4096, 2):
        found = nd.connected_components(nd.linked_fingerprints(table_, tree_size=tree_size)).collect()
        group = {r["node"] % (1 << 64): r["component"] for r in found}
        own = [group.get(v, v - (1 << 64) if v >> 63 else v) for v in values]
        assert len(set(zip(own, expected))) == len(set(own)) == len(set(expected))


def test_close_fingerprints_agree_under_a_finer_mask():
    draw = random.Random(6)
    mask = 0
    while (free := [i for i in range(64) if not mask >> i & 1])[nd.TREE_BITS:]:
        masks = nd.finer_masks(mask, 3)
        assert len(masks) == 10 and all(m & mask == mask and m.bit_count() > mask.bit_count() for m in masks)
        for _ in range(200):
            apart = sum(1 << i for i in draw.sample(free, 3))
            assert any(not apart & m for m in masks)
        mask = draw.choice(masks)


def test_one_document_of_each_group_stays(spark):
    texts = [prose(1, 200), prose(2, 200), prose(1, 200), None, ""]
    left = nd.drop_near_duplicates(table(spark, texts))
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 1, 3] and "digest" in left.columns
    assert nd.near_duplicate_groups(table(spark, texts).limit(0)).count() == 0
