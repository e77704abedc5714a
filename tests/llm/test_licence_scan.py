"""The licence scan against plain searches, on invented texts."""

import random
import re

from tidemark.llm import licence_scan
from tidemark.llm.licence_scan import SuffixAutomaton, Template
from tidemark.llm.licence_templates import NAMES, NOTICES


def test_automaton_knows_all_runs_and_names():
    chosen = random.Random(3)
    for _ in range(200):
        templates = [Template(str(i), [chosen.choice([b"a", b"b", b"c"]) for _ in range(chosen.randrange(1, 9))], i < 2, False) for i in range(4)]
        automaton = SuffixAutomaton(templates)
        for template in templates:
            for begin in range(len(template.words)):
                state = 0
                for end in range(begin, len(template.words)):
                    state = automaton.edges[state][template.words[end]]
                    run = template.words[begin:end + 1]
                    assert automaton.ends[state] == [(n, e) for n, other in enumerate(templates) for e in range(len(other.words))
                                                     if e + 1 >= len(run) and other.words[e + 1 - len(run):e + 1] == run]
        text = [chosen.choice([b"a", b"b", b"c", b"d"]) for _ in range(50)]
        found = [(span.label, span.first_word) for span in automaton.scan(b" ".join(text))[1] if span.is_name]
        assert sorted(found) == sorted((t.label, i) for t in templates[:2] for i in range(50) if text[i:i + len(t.words)] == t.words)


def test_changed_and_repeated_notices(monkeypatch):
    """A notice is found with words replaced, twice in a text, and across the pieces of a long one."""
    monkeypatch.setattr(licence_scan, "BYTES_AT_ONCE", 50)
    automaton = SuffixAutomaton(licence_scan.licence_templates())
    for label, notice in NOTICES.items():
        words = notice.split()
        changed = " ".join([*words[:12], "something", "else", *words[14:]])
        count, spans = automaton.scan(f"Before it. {notice} {'between ' * 30} {changed} After it.".encode())
        found = [span for span in spans if not span.is_name]
        assert [span.label for span in found] == [label, label]
        assert found[0].covered == 1 and 0.7 < found[1].covered < 1
        assert (found[0].first_word, found[1].last_word) == (2, count - 3)


def test_other_texts_hold_no_licence():
    automaton = SuffixAutomaton(licence_scan.licence_templates())
    assert automaton.scan(b"Permission to use this software is hereby denied; the license of apache helicopters, by cc")[1] == []


def test_spans_of_odd_rows(spark):
    texts = [None, "", "Apache\nLICENSE, mit-license", "the CC-BY licence cc by", "xapache license", "é apache license é", "cc by " * 3000]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts * 2)], "doc_id long, text string, n_words string")
    found = {row.doc_id: row for row in licence_scan.find_licences(docs, "doc_id").collect()}
    for i, text in enumerate(texts * 2):
        words = " ".join(re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower()))
        places = sorted((words.count(" ", 0, hit.start()), label) for name, label in NAMES.items()
                        for hit in re.finditer(rf"(?<![^ ]){name}(?![^ ])", words))
        assert found[i].n_words == len(words.split())
        assert [(span.first_word, span.label) for span in found[i].spans if span.in_base] == places
    assert licence_scan.find_licences(docs.limit(0), "doc_id").collect() == []


def test_report(spark, sf0001):
    found = licence_scan.licence_report(spark, sf0001).collect()
    assert all((row.n_base == 0) == (row.first_word is None) == (row.base_labels == "") and 0 <= row.score <= 1 for row in found)
    assert all(set(row.base_labels.split(",")) <= set(row.labels.split(",")) for row in found if row.base_labels)
