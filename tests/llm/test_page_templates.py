"""Documents that share a page template are no near duplicates and must not be compared all with all. All texts are made up."""

from __future__ import annotations

import random

import pytest

from ballotlake.llm import clusters, near_duplicates


def sentence(r: random.Random, count: int) -> list[str]:
    return ["".join(r.choices("abcdefghij", k=6)) for _ in range(count)]


@pytest.fixture(scope="module")
def pages(spark):
    """600 pages of which half of the words are one template; every twentieth has a near copy."""
    r = random.Random(4)
    template = sentence(r, 60)
    rows = []
    for i in range(600):
        own = sentence(r, 60)
        rows.append((i, " ".join(template + own)))
        if i % 20 == 0:
            rows.append((1000 + i, " ".join(template + own[:-5] + sentence(r, 5))))
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("block", [2048, 100])
def test_only_near_copies_are_linked_whatever_the_block_size(monkeypatch, pages, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SKETCHES", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block // 50)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(pages).collect()}
    assert found == {i: i % 1000 for i in found} and len(found) == 630


def test_texts_of_pages_from_one_template_are_not_gathered(monkeypatch, pages):
    dealt = []

    def watched(rows, *rest):
        dealt.append((rows.columns, clusters.dealt_in_blocks(rows, *rest)))
        return dealt[-1][1]

    monkeypatch.setattr(near_duplicates, "dealt_in_blocks", watched)
    near_duplicates.near_duplicates(pages).count()
    assert [table.count() for columns, table in dealt if "text" in columns] == [60]


def test_groups_hold_all_pairs_that_share_a_key(spark):
    pairs = [(i, k) for i in range(40) for k in (i // 2, 100 + i // 3, 200 + i % 7)] + [(90, 500), (91, 500), (92, 501)]
    keys = spark.createDataFrame(pairs, "id long, key long")
    for most in (1000, 5):
        groups = {}
        for row in clusters.candidate_groups(keys, most).collect():
            groups.setdefault(row.cluster, set()).add(row.id)
        wanted = {(a, b) for a, k in pairs for b, other in pairs if k == other and a < b}
        assert all(any({a, b} <= group for group in groups.values()) for a, b in wanted)
        assert 92 not in set().union(*groups.values())
        assert most == 1000 or max(map(len, groups.values())) < 20
