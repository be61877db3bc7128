"""Replies to texts that several messages share: each goes to the last one before it."""

from __future__ import annotations

from meterlake.llm.quotes import link_quotes

THREADS = 40


def test_equal_openings_keep_their_own_replies(spark):
    """Made-up threads that all open with the same words; every reply quotes what it answers."""
    rows = []
    for k in range(THREADS):
        first = k * 1000
        rows += [(first, "Hello there"), (first + 1, f"Thread {k}.\n\n> Hello there"), (first + 7, f"Indeed {k}.\n\n> Thread {k}.\n>> Hello there"), (first + 9, "Me too\n> Hello there")]
    rows += [(None, "Hello there"), (5, "> Hello there\nHello there")]
    found = link_quotes(spark.createDataFrame(rows, "message_id long, text string"))
    by_id = {r.message_id: r for r in found.collect()}
    assert len(by_id) == len(rows)
    for k in range(1, THREADS):
        first = k * 1000
        thread = [by_id[first + n] for n in (0, 1, 7, 9)]
        assert [r.parent_id for r in thread] == [None, first, first + 1, first]
        assert {r.conversation_id for r in thread} == {first} and [r.position for r in thread] == [1, 2, 3, 4]
    # Message 5 says the same below a quote; a quote without that quote means the opening itself.
    assert by_id[5].parent_id == 0 and by_id[9].parent_id == 0 and [by_id[n].position for n in (0, 1, 5, 7, 9)] == [1, 2, 3, 4, 5]
    assert by_id[None].parent_id is None and by_id[None].own_text == "Hello there"
