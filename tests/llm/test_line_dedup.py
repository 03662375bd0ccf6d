"""Repeated lines against comparing every line with all earlier ones."""

from __future__ import annotations

import random

from feedyard.llm import line_dedup


def alike(a, b):
    """Equal words, or one edit: of a word between lines of nine words and more, of a character between shorter ones."""
    if a == b:
        return True
    if max(len(a), len(b)) < 9:
        a, b = " ".join(a), " ".join(b)
        if min(len(a), len(b)) < 3:
            return False
    elif min(len(a), len(b)) < 9:
        return False
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def brute(rows):
    seen, out = [], {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        left = []
        lines = (text or "").split("\n")
        for line in lines:
            words = line.strip(" ").split(" ")
            if line.strip(" ") == "" or not any(alike(words, s) for s in seen):
                left.append(line)
            if line.strip(" "):
                seen.append(words)
        out[i] = ("\n".join(left), len(lines), len(lines) - len(left))
    return out


def made_up_rows():
    pick = random.Random(6)
    base = [[f"w{pick.randrange(60)}" for _ in range(n)] for n in (3, 8, 9, 10, 16, 17, 18, 32, 33, 34, 60)]
    rows = [(None, "lost line\n\nlost line"), (1, None), (2, ""), (3, "\n \n"), (4, "tail\n"), (5, "long " * 5000)]
    for i in range(10, 60):
        lines = []
        for _ in range(6):
            words = list(pick.choice(base))
            for _ in range(pick.randrange(3)):
                at = pick.randrange(len(words))
                change = pick.randrange(3)
                words[at:at + (change < 2)] = [] if change == 0 else [f"w{pick.randrange(60)}"]
            lines.append(" ".join(words))
        rows.append((i, "\n".join(lines)))
    return rows


def test_against_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, hash int")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == brute(rows)


def test_repeated_rows_and_templates(spark):
    filled = [(i, f"dear customer {i} we thank you for your order of last week") for i in range(300)]
    docs = spark.createDataFrame(filled + filled[:2], "doc_id long, text string")
    got = line_dedup.without_repeated_lines(docs).collect()
    assert len(got) == 302
    assert {r.doc_id for r in got if r.n_removed == 0} == {0}


def test_short_lines_but_for_one_character(spark):
    texts = ["Page 1 of 9", "Page 2 of 9", "Menu", "Menus", "The anhely eran.", "The, anhely eran.", "Page 23 of 9", "abcdefghi", "a b c d e f g h i"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = line_dedup.without_repeated_lines(docs).collect()
    assert {r.doc_id for r in got if r.n_removed} == {1, 3, 5, 6}


def test_empty_table(spark):
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_lines_equal_up_to_outer_blanks(spark):
    docs = spark.createDataFrame([(1, "  one two \nab  cd"), (2, "one two\nab cd ef\n   "), (3, "\tone two")], "doc_id long, text string")
    lines = {(r.doc.id, r.number): r.hash for r in line_dedup.line_table(docs, "text", "doc_id").collect()}
    assert lines[1, 0] == lines[2, 0] != lines[3, 0]
    assert lines[2, 2] is None
    assert "words" not in line_dedup.line_table(docs, "text", "doc_id").columns  # most lines never need them


def test_a_line_has_one_variant_per_missing_word_and_itself(spark):
    lines = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "x", "c"]), (3, ["a", "c"])], "order long, words array<string>")
    found = {}
    for r in line_dedup.variants(lines).collect():
        found.setdefault(r.order, {})[r.i] = r.key
    assert {order: sorted(keys) for order, keys in found.items()} == {1: [-1, 0, 1, 2], 2: [-1, 0, 1, 2], 3: [-1, 0, 1]}
    assert found[1][1] == found[2][1] == found[3][line_dedup.WHOLE]
