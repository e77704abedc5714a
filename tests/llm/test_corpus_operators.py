"""Corpus operators against plain Python versions, on small invented texts with odd rows among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import (components, decontamination, html_text, line_dedup, mixing, quality, repeated_text, secret_scan,
                          sharding, simhash, token_files)

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string"
WORDS = "the of and to river stone light walked under seven quiet hills while nobody looked at them again before evening".split()


def prose(seed, words):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + (f"{chosen.randrange(900)}x" if chosen.random() < 0.3 else "") for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, empty ones, repeats, a long one, and extra columns named like results."""
    passage = prose(0, 60)
    texts = [None, "", " \n\t ", "one", "Two  words", prose(1, 40), prose(1, 40), prose(1, 39) + " changed", passage,
             prose(2, 30) + " " + passage + "\n" + prose(3, 30), prose(4, 20) + "\n" + passage + " é " + prose(5, 9), prose(6, 9000),
             "a " * 400, "é" * 300, "A line that is long enough\nx", "  a LINE that is long enough\r\ny", "a line that is long enough",
             " " + prose(7, 25)]
    rows = [(i if i != 5 else None, text, [None, "en", "xx"][i % 3], [None, "b", "a"][i % 3], "s", "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[9], rows[9]], SCHEMA).cache()


def rows_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def counted(frame):
    return Counter(map(tuple, frame.collect()))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([(1, prose(0, 60))], "item_id long, text string")
    results = [quality.judge_quality(none), simhash.near_duplicate_groups(none), line_dedup.drop_repeated_lines(none),
               repeated_text.remove_repeated(none), secret_scan.find_secrets(none), mixing.mix_documents(none),
               sharding.shard_documents(none), decontamination.contaminated(none, benchmark),
               decontamination.contaminated(docs, benchmark.limit(0))]
    assert [frame.count() for frame in results] == [0] * len(results)


def test_quality_counts(docs):
    def expected(text):
        words, lines = words_of(text), [line for line in text.split("\n") if words_of(line)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
    got = quality.judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert counted(got) == Counter((i, *expected(text)) for i, text in rows_of(docs))
    assert quality.keep_good(docs).columns == docs.columns


def test_identical_and_disjoint_histograms(spark):
    row = spark.range(1).select(quality.shannon_distance(F.array(F.lit(0.5), F.lit(0.5)), F.array(F.lit(0.5), F.lit(0.5))).alias("same"),
                                quality.shannon_distance(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1.0))).alias("apart")).first()
    assert (row.same, row.apart) == (0.0, 1.0)


def test_simhash_groups(docs):
    def expected(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    rows = [(i, expected(text)) for i, text in rows_of(docs)]
    group = {p: {p} for _, p in rows}
    for p in list(group):
        for q in list(group):
            if bin(p ^ q).count("1") <= 2 and group[p] is not group[q]:
                group[p] |= group[q]
                for member in group[p]:
                    group[member] = group[p]
    want = Counter((i, simhash.signed(p), min((j for j, q in rows if q in group[p] and j is not None), default=None)) for i, p in rows)
    assert counted(simhash.near_duplicate_groups(docs)) == want


def test_one_row_stays_of_each_group(spark):
    texts = [prose(i, 40) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (9, texts[4]), (8, texts[4]),
            (None, texts[4]), (5, texts[5])]
    got = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert counted(got) == Counter([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (5, texts[5])])


def test_links_between_all_near_fingerprints(spark):
    chosen = random.Random(3)
    base = [chosen.getrandbits(64) for _ in range(20)]
    prints = {b ^ sum({1 << chosen.randrange(64) for _ in range(chosen.randrange(4))}) for b in base for _ in range(15)}
    links = simhash.close_links(spark.createDataFrame([(simhash.signed(p),) for p in prints], "fingerprint long"))
    roots = {r.member: r.root for r in components.components(links).collect()}
    for p in prints:
        for q in prints:
            if p != q and bin(p ^ q).count("1") <= 2:
                assert roots[simhash.signed(p)] == roots[simhash.signed(q)]


def test_a_long_chain_is_one_component(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (5, 5)], "a long, b long")
    roots = {r.member: r.root for r in components.components(links).collect()}
    assert roots == {**dict.fromkeys(range(300), 0), 900: 900, 901: 900}


def test_repeated_lines(docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, text in rows_of(docs):
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).update({i} - {None})
    def expected(i, text):
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        return i, len(lines), len(lines) - len(kept), "\n".join(kept)
    assert counted(line_dedup.drop_repeated_lines(docs)) == Counter(expected(i, text) for i, text in rows_of(docs))


def test_repeated_text(docs, monkeypatch):
    def expected(rows):
        texts = [text.encode() for _, text in rows]
        counts = Counter(text[i:i + 200] for text in texts for i in range(len(text) - 199))
        for (i, _), text in zip(rows, texts):
            covered = np.zeros(len(text) + 1, bool)
            for at in range(len(text) - 199):
                if counts[text[at:at + 200]] > 1:
                    covered[at:at + 200] = True
            runs = int((covered[:-1] & ~np.concatenate([[False], covered[:-1]])[:len(text)]).sum())
            yield i, len(text), int(covered.sum()), runs, bytes(b for b, c in zip(text, covered) if not c)
    want = Counter(expected(rows_of(docs)))
    assert Counter((*r[:4], bytes(r[4])) for r in repeated_text.remove_repeated(docs).collect()) == want
    monkeypatch.setattr(repeated_text, "MAX_STRINGS", 1)       # every shared anchor takes the counting way
    monkeypatch.setattr(repeated_text, "BYTES_AT_ONCE", 4096)
    assert Counter((*r[:4], bytes(r[4])) for r in repeated_text.remove_repeated(docs).collect()) == want


def test_number_coding_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], dtype=np.uint32)
    lists = [numbers[:n] for n in range(len(numbers) + 1)]
    coded = token_files.encode_numbers(np.concatenate(lists), np.array([len(some) for some in lists]))
    for some, *parts in zip(lists, *coded):
        control, data = (np.frombuffer(part, np.uint8) for part in parts)
        assert token_files.decode_numbers(control, data)[:len(some)].tolist() == some.tolist() and len(control) == -(-len(some) // 4)


def test_token_files(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_file(docs, f"{scratch}/tokens", path)
    got = token_files.read_token_file(spark, f"{scratch}/tokens").orderBy("start").collect()
    want = Counter((i, *tokenizer.encode(text, add_special_tokens=False).ids, 1) for i, text in rows_of(docs))
    assert Counter((r.doc_id, *r.ids) for r in got) == want
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)


@pytest.mark.parametrize("text", ["don't, it's.", "x<|endoftext|>. y<|startoftext|>z", "12.5%, 3rd.)). ½.", "»word«. ΑΣ.", "a\x1cb \x1f", "é ́a, .", "Don'T we'LL 'tis",
                                  "¿Qué ÀÉ×ß? «Straße» 4² ª", "naïve. e\u0301 \u0130X", "<|ENDOFTEXT|> x", "a\x00B\x85c\xa0d"])
def test_words_encode_as_in_their_text(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    ids = np.frombuffer(token_files.WordEncoder(path, token_files.id_kind(path)).encode(text), token_files.id_kind(path)).tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_secrets(spark):
    # All credentials are invented for the test.
    random_text = "q7Rz1Kp9Xw3Lt5Vb8Nm2"
    texts = [f"the token = '{'ab12' * 9}' and AKIA{'Q7' * 9}", "PassWord:short secret=token: abcdef12", f"key {random_text} here",
             "see 123e4567-e89b-12d3-a456-426614174000 or src/some/long/path/to_a_file", None, "", "x" * 200_000 + " apikey=abcdefg"]
    got = [r for r in secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
           .withColumn("list", secret_scan.span_list(F.col("spans"))).orderBy("doc_id").collect()]
    assert [r["list"] for r in got] == ["assign:4:49,hex:13:49,access:55:77", "", "entropy:4:24", "", "", "", "assign:200001:200015"]
    assert [len(r["assign"]) for r in got] == [1, 0, 0, 0, 0, 0, 1]


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 890)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5 share 2000: a and c stop at 300 and 30, b and the null source share 1670 as 2 to 5.
    assert {k: round(v, 6) for k, v in got.items()} == {"a": 300, "c": 30, "b": round(1670 * 2 / 7, 6), None: round(1670 * 5 / 7, 6)}


def test_mix_takes_what_targets_ask(docs):
    plan = mixing.plan_mix(mixing.sized(docs)).collect()
    largest = max(r["size"] for r in plan)
    for source in {r.source for r in plan}:
        rows = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= largest / 2 + 1
        assert all(r.taken <= 3 * r["size"] and all(0 <= p <= 1 for p in r.positions) for r in rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.positions) for r in plan)


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"copy {i // 4}" for i in range(400)] + ["hot"] * 500 + [f"single {i}" for i in range(603)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = sharding.shard_documents(rows).collect()
    shards = {s: sorted(r.slot for r in got if r.shard == s) for s in range(16)}
    assert {len(slots) for slots in shards.values()} <= {len(texts) // 16, len(texts) // 16 + 1}
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    homes = {}
    for r in got:
        homes.setdefault(r.text or "", set()).add(r.shard)
    # With a third of all rows in one link and small shards, a few of the hundred small links may be cut; most must not.
    assert sum(len(places) > 1 for text, places in homes.items() if text != "hot") <= 20


def test_decontamination_finds_reparameterised_items(spark):
    # Invented exam questions.
    item = "A train leaves Oslo at 9 and drives 120 km in 2 hours , then 120 km more to Bergen ; how fast was it on the way there ?"
    other = item.replace("120", "75").replace("Oslo", "Turin").replace("Bergen", "Parma")
    mixed_up = item.replace("120", "75", 1)
    docs = [f"{prose(1, 50)}. {item} {prose(2, 50)}", f"{prose(3, 9)}. {other}", f"{prose(4, 9)}. {mixed_up}", prose(5, 400), None, ""]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(frame, benchmark).collect()) == [(0, 7), (1, 7)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(frame, benchmark).collect()) == [2, 3, 4, 5]


def test_short_items_are_found_wherever_they_stand(spark):
    # Invented exam questions.
    items = ["What is the capital of France?", "In which year did he die", "A mole is how many atoms", "Paris lies on which river"]
    docs = [f"{prose(i, 30)} 12) {item} {prose(i + 9, 30)}" for i, item in enumerate(items)] + ["He asked: " + items[0], "12) What is the colour of France?"]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([*enumerate(items), (8, "the answer to it all is 42"), (9, items[2])], "item_id long, text string").coalesce(1)
    found = sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(frame, benchmark).collect())
    assert found == [(0, 0), (1, 1), (2, 2), (2, 9), (3, 3), (4, 0)]


def test_main_text():
    # An invented page.
    page = ("<html><body><header class=top><h1>Site</h1></header><div id=menu><a href=/>Home</a></div><div class=post><h2>Title &amp; more</h2>"
            "<p>A long paragraph of text that goes on\n for a while, really.<p>Short.<p>An<b>oth</b>er text with a <a href=x>link</a> in it.</div>"
            "<div class='post-comments'><p>Nice article, I have to say, thank you very much for it</div><div class=ad>Buy this now</div>"
            "<form>Name <input></form><footer>(c)</footer><script>var x='<p>no</p>'</script></body></html>")
    assert html_text.main_text(page) == ("Title & more\n\nA long paragraph of text that goes on for a while, really.\n\nShort.\n\n"
                                         "Another text with a link in it.")
    assert [html_text.main_text(x) for x in ("", "plain", "<p>one", "<![if IE]>a<![endif]>b", "<", "<script>open")] == ["", "plain", "one", "ab", "<", ""]


def test_text_is_kept_from_all_parts_of_a_page():
    # Invented pages.
    body = [prose(i, words) for i, words in enumerate([150, 20, 90, 200, 10, 120])]
    paragraphs = "".join(f"<p>{text}</p>" for text in body)
    parts = "<div id=menu><a href=/>Home</a></div><div><h1>Title</h1><p>A short lead.</p></div><div>", "</div><div class=ad>Buy this now</div>"
    assert html_text.main_text(paragraphs.join(parts)) == "\n\n".join(["Title", "A short lead.", *body])
    several = "".join(f"<article><h2>Part</h2><p>{text}</p></article>" for text in (body[3], body[0], body[2]))
    assert html_text.main_text(f"<body>{several}</body>") == "\n\n".join(["Part", body[3], "Part", body[0], "Part", body[2]])
    article = f"<main><p>By someone</p><article><h2>Title</h2><div>{paragraphs}</div></article></main>"
    assert html_text.main_text(article) == "\n\n".join(["By someone", "Title", *body])


@pytest.mark.parametrize("page", [
    "<article><p class=ad>Buy<p>Real text</article>", "<article><p class=ad>Buy <b class=ad>now<h2>Real text</h2></article>",
    "<ul><li class=ad>Buy<ul><li>now</ul><li>Real text</ul>", "<dl><dt class=ad>Buy<dd>Real text</dl>",
    "<table><tr><td class=ad>Buy<table><tr><td>now</table><td>Real text</table>", "<table><tr class=ad><td>Buy<td>now<tr><th>Real text</table>",
    "<table><tr><th><ul><li class=ad>Buy</ul><td>Real text</table>", "<div><address><p class=ad>Buy</address>Real text</div>",
    "<html><head><title>Buy</title><body>Real text", "<head><meta name=a><title>Buy</title>\nReal text<br>"])
def test_omitted_end_tags_end_what_is_skipped(page):
    # Invented pages.
    assert html_text.main_text(page) == "Real text"


def test_pages_with_nulls(spark):
    pages = spark.createDataFrame([(1, None, None), (None, "u", "<p>text &eacute;</p>")], "page_id long, url string, html string")
    assert counted(html_text.extract_text(pages, "page_id", "url")) == Counter([(1, None, ""), (None, "u", "text é")])


def test_rows_of_numbers_are_no_benchmark_item(spark):
    """An item of bare numbers is found with its own numbers only, and long rows of numbers cost no more than other texts."""
    item = "Sort these numbers : " + " ".join(str(n) for n in range(0, 420, 7))
    chosen = random.Random(3)
    texts = [" ".join(str(chosen.randrange(10**6)) for _ in range(2000)) for _ in range(50)] + [f"{prose(1, 30)} {item} {prose(2, 30)}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [row.doc_id for row in decontamination.contaminated(frame, benchmark).collect()] == [50]


def test_names_with_another_meaning_stay_in_the_article():
    long = "A paragraph of the article that goes on for a while, as paragraphs do. " * 3
    blocks = ['<p class="share-price">The price fell to 12.</p>', '<p id="comment-on-law">The law says otherwise.</p>',
              '<div class="search-results">Nine results were found in the field.</div>', '<p><a href="/r">Read the full report here</a></p>']
    gone = ['<div class="ad-box">Buy now</div>', '<div id="cookie-banner">We use cookies</div>', "<p><a>One</a></p><p><a>Two</a></p><p><a>Three</a></p>"]
    page = "<html><body><article>" + "".join(f"<p>{long}</p>{block}<p>{long}</p>{other}<p>{long}</p>" for block, other in zip(blocks, [*gone, ""])) + "</article></body></html>"
    text = html_text.main_text(page)
    assert all(re.sub("<[^>]*>", "", block) in text for block in blocks)
    assert not any(word in text for word in ("Buy now", "cookies", "One", "Two"))


def test_copies_stay_together_where_hardly_any_text_is_unique(spark):
    """A third of the rows are one text, nearly all others are copies in groups of nine."""
    rows = [(i, "hot" if i % 3 == 0 else f"text {i // 14}", "x") for i in range(6000)] + [(i, f"unique {i}", "x") for i in range(6000, 6060)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string"))
    sizes = [row["count"] for row in placed.groupBy("shard").count().collect()]
    split = placed.where("text <> 'hot'").groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count()
    assert max(sizes) - min(sizes) <= 1 and len(sizes) == sharding.SHARDS
    assert split <= sharding.SHARDS      # at most where one shard's quota ends


def highest_entropy(value, window=20):
    windows = [Counter(value[i:i + window]) for i in range(len(value) - window + 1)]
    return max(-sum(n / window * np.log2(n / window) for n in counts.values()) for counts in windows)


def test_window_entropy_follows_its_counts(spark):
    chosen = random.Random(3)
    values = ["".join(chosen.choice(letters) for _ in range(size)) for letters in ("ab", "abcdefgh", "aB3+/=_xyz") for size in (20, 21, 45, 300)]
    rows = spark.createDataFrame([(value,) for value in values + ["a" * 20]], "value string")
    for row in rows.select("value", secret_scan.highest_entropy(F.col("value")).alias("bits")).collect():
        assert row.bits == pytest.approx(highest_entropy(row.value), abs=1e-9)


def test_random_strings_are_told_from_long_words(spark):
    # Invented strings, no real credentials.
    chosen = random.Random(4)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    kinds = {"lower": lower, "upper": upper, "letters": lower + upper, "lower and digits": lower + digits,
             "all": lower + upper + digits, "signs": lower + upper + digits + "+/", "HEX": digits + "ABCDEF"}
    rows = [(kind, "key " + "".join(chosen.choice(letters) for _ in range(32)) + " end") for kind, letters in kinds.items() for _ in range(200)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id string, text string"))
    share = {r.doc_id: r.share for r in found.groupBy("doc_id").agg(F.avg((F.size("spans") > 0).cast("int")).alias("share")).collect()}
    assert set(share) == set(kinds) and min(share.values()) >= 0.9, share
    words = ["internationalization", "counterrevolutionaries", "electroencephalographically", "Donaudampfschifffahrtsgesellschaft",
             "Rechtsschutzversicherungsgesellschaften", "anticonstitutionnellement", "otorhinolaryngologist", "a_name_of_several_words_in_a_row",
             "MAXIMUM_NUMBER_OF_CONNECTIONS", "well-known-state-of-the-art", "20270109-20270110-20270111", "abcdefghijklmnopqrstuvwxyz"]
    found = secret_scan.find_secrets(spark.createDataFrame([(word, f"so {word} it is") for word in words], "doc_id string, text string"))
    assert [r.doc_id for r in found.where(F.size("spans") > 0).collect()] == []


@pytest.mark.parametrize("batches", [1, 2, 5, 9])
def test_lines_stay_in_the_last_document_however_batches_fall(spark, batches):
    lines = [f"line number {i} of this little corpus" for i in range(12)]
    chosen = random.Random(5)
    texts = {i: "\n".join(chosen.choice(lines[:3] if i % 3 else lines) for _ in range(6)) for i in range(60)}
    holders = {line: [i for i, text in texts.items() if line in text.split("\n")] for line in lines}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in line_dedup.drop_repeated_lines(docs, batches).collect():
        kept = [x for x in texts[row.doc_id].split("\n") if len(holders[x]) < 3 or row.doc_id == max(holders[x])]
        assert row.text == "\n".join(kept) and row.n_dropped == 6 - len(kept)


def test_texts_unlike_their_language_are_rejected(spark):
    # An invented language whose twelve small words make up half of every ordinary text.
    chosen = random.Random(6)
    small = ["ka", "lo", "mi", "né", "pu", "ra", "se", "ti", "vo", "wa", "xi", "zu"]

    def text(share, sign=""):
        return " ".join((chosen.choice(small).capitalize() if chosen.random() < 0.1 else chosen.choice(small)) if chosen.random() < share
                        else "".join(chosen.choice("bdfghjklmnprst") + chosen.choice("aeiou") for _ in range(4)) + sign for _ in range(200))

    rows = [(i, text(0.5), "xx") for i in range(60)] + [(100, text(0), "xx"), (101, text(0.5, "$$$$$$$$$"), "xx"), (102, "ka lo", "xx"),
                                                         (103, text(0), None), (104, text(0.5), "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.top for r in quality.common_words(docs).where("_lang = 'xx'").collect()] == [small]
    assert sorted(r.doc_id for r in quality.judge_quality(docs).where("not kept").collect()) == [100, 101, 102]
