"""SimHash groups, links and components against brute force."""

from itertools import combinations

import numpy as np
import xxhash

from linewise.llm.components import connected_components
from linewise.llm.neighbours import group_near, near_links
from linewise.llm.simhash import fingerprint, keep_one_of_each_group, near_duplicate_groups


def roots(nodes, links):
    """Smallest reachable node of each, by plain union."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def simhash_by_hand(text, n=4):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).encode().split()]
    parts = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def clustered(seed, size):
    """Fingerprints made up for the test: clusters around a few centres, and strangers."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 2**63, 6).tolist()
    out = {0, 2**64 - 1, *rng.integers(0, 2**63, size).tolist()}
    for c in centres:
        for _ in range(size // 3):
            for b in rng.integers(0, 64, rng.integers(0, 6)).tolist():
                c ^= 1 << b
            out.add(c)
    return sorted(out)


def test_fingerprint_equals_vote_by_hand():
    for text in ["", " \n", "a", "A b\tc", "A b c d", "É x É x É x É x y", "w " * 50 + "The end. the END."]:
        assert fingerprint(text) == simhash_by_hand(text)


def test_grouping_and_links_lose_no_connection(spark):
    values = clustered(1, 150)
    near = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 4]
    assert near
    expected = roots(values, near)
    label = group_near(np.array(values, np.uint64), 4, block=50)
    assert {v: values[i] for v, i in zip(values, label.tolist())} == expected

    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "v bigint"), 4).collect()
    links = [(r.a % 2**64, r.b % 2**64) for r in links]
    assert all((a ^ b).bit_count() > 0 for a, b in links)
    assert roots(values, links) == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (159, 160), (160, 159)]
    found = connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()
    nodes = {n for link in links for n in link}
    assert sorted((r.node, r.component) for r in found) == sorted(roots(nodes, links).items())
    assert connected_components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0


def test_groups_and_keepers_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(5, long), (3, long + " more"), (9, long), (9, long), (2, "other words entirely here now"),
            (None, None), (8, ""), (7, " \n "), (None, "no id but text of its own"), (4, "four")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, print string, component int")
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    prints = {(r.doc_id, r.print % 2**64) for r in found}
    assert prints == {(i, simhash_by_hand(t or "")) for i, t in rows}
    group = {(r.doc_id, r.print % 2**64): r.component_id for r in found}
    assert group[(5, fingerprint(long))] == 3 and group[(8, 0)] == 7 and group[(None, 0)] == 7
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [
        (-1, "no id but text of its own"), (2, "other words entirely here now"), (3, long + " more"), (4, "four"), (7, " \n ")]
    assert keep_one_of_each_group(docs.where("doc_id < 0")).count() == 0


def test_more_fingerprints_are_cut_into_more_blocks():
    from linewise.llm.neighbours import blocks_for

    assert [blocks_for(n) for n in (0, 1_000_000, 1_000_000_000, 50_000_000_000)] == [6, 6, 7, 8]
