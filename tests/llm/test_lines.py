"""Boilerplate removal, against exact counts of distinct sites."""

from __future__ import annotations

from stablelens.llm.lines import drop_boilerplate


def test_lines_on_many_sites_go(make_docs):
    own = "this line stands on this page alone and is long enough to outweigh the rest, page "
    rows = [(i, f"{own}{i}\n footer \n\nrare" if i < 9 else f"{own}{i}\nfooter", f"s{i}") for i in range(30)]
    out = {r["doc"]["doc_id"]: r for r in drop_boilerplate(make_docs(rows), min_sites=10).collect()}
    assert out[3]["text"] == f"{own}3\n\nrare" and (out[3]["n_lines"], out[3]["n_removed"]) == (4, 1)
    assert out[20]["text"] == f"{own}20" and len(out) == 30


def test_one_site_repeating_a_line_keeps_it(make_docs):
    rows = [(i, f"some longer text of page {i}\nmotto", f"s{i % 9}") for i in range(200)]
    assert all(r["n_removed"] == 0 for r in drop_boilerplate(make_docs(rows), min_sites=10).collect())
    rows.append((900, "yet another longer text\nmotto", None))
    assert all(r["n_removed"] == 1 for r in drop_boilerplate(make_docs(rows), min_sites=10).collect())


def test_copies_of_a_whole_page_stay_whole(make_docs):
    rows = [(i, "first line\nsecond line", f"s{i}") for i in range(40)]
    assert {r["text"] for r in drop_boilerplate(make_docs(rows), min_sites=10).collect()} == {"first line\nsecond line"}


def test_short_pages_lose_lines_that_outweigh_their_own_text(make_docs):
    footer = "all rights reserved by the owners of this site and of its pages"
    rows = [(i, f"note {i} {i * 7}\n{footer}", f"s{i}") for i in range(30)]
    rows += [(100 + i, f"a page that was copied\nwith all lines\n{footer}", f"s{i}") for i in range(12)]
    out = {r["doc"]["doc_id"]: r["text"] for r in drop_boilerplate(make_docs(rows), min_sites=10).collect()}
    assert out == {i: t.removesuffix(f"\n{footer}") for i, t, _ in rows}


def test_near_copies_keep_their_common_lines(make_docs):
    page = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(10)]
    rows = [(i, "\n".join([*page[:-1], f"{page[-1]} edited{i}"]), f"s{i}") for i in range(30)]
    assert {r["doc"]["doc_id"]: r["text"] for r in drop_boilerplate(make_docs(rows), min_sites=10).collect()} == {i: t for i, t, _ in rows}


def test_rows_without_an_id_lose_boilerplate_too(make_docs):
    rows = [(None if i % 2 else i, f"a page of its own, number {i}\nfooter", f"s{i}") for i in range(30)]
    rows += rows[:2]
    assert {r["text"] for r in drop_boilerplate(make_docs(rows), min_sites=10).collect()} == {f"a page of its own, number {i}" for i in range(30)}


def test_odd_rows(make_docs, odd_rows):
    out = drop_boilerplate(make_docs(odd_rows), min_sites=1).collect()
    texts = sorted(((r["doc"]["doc_id"], r["text"]) for r in out), key=str)
    blank = {1: None, 2: "", 3: " \n\t ", 6: ""}
    assert texts == sorted(((i, blank.get(i, "")) for i, _, _ in odd_rows), key=str)
    assert drop_boilerplate(make_docs(odd_rows).limit(0)).count() == 0
