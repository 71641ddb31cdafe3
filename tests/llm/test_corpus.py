"""The corpus operators on small made-up texts, against plain Python or the libraries they must agree with."""

import collections
import math
import os
import random
import re

import pytest

from halfstar.llm import (byte_bpe, decontamination, language_model, near_duplicates, page_text, personal_data,
                          quality_classifier, quality_rules, queries, token_counts, toxicity)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
STORY = " ".join(f"word{i}" for i in range(120))
# Made-up rows: a null, an empty and a very long text, ties, repeats, and columns whose names operators use themselves.
TEXTS = [None, "", " \n\t", "one", STORY, STORY, STORY.replace("word60", "other"), "x " * 30_000, "the end " * 40,
         "Call +1 (802) 555-9869 or write to a.b@mail.example.com", "été naïve 日本語 😀 don't", "a" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None, 0, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string, copy int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_rules_count_like_plain_python(docs, empty):
    found = by_id(quality_rules.judge(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality_rules.judge(empty).count() == 0


def test_near_duplicates_are_grouped_under_their_smallest_id(docs, empty):
    found = {i: r.group_id for i, r in by_id(near_duplicates.group(docs)).items()}
    assert found == {i: 4 if i in (4, 5, 6) else i for i in range(len(TEXTS))}
    assert near_duplicates.group(empty).count() == 0


def test_texts_that_repeat_a_line_are_near_duplicates_of_those_that_do_not(spark):
    rows = []
    for i in range(10):
        text = " ".join(f"t{i}w{k}" for k in range(204))
        rows += [(2 * i, text), (2 * i + 1, text + 40 * (" " + " ".join(f"t{i}line{k}" for k in range(12))))]
    found = by_id(near_duplicates.group(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.group_id for i, r in found.items()} == {i: i - i % 2 for i in range(20)}


def test_copies_that_resemble_only_their_original_are_one_group(spark, monkeypatch):
    original = [f"word{i}" for i in range(300)]
    rows = [(1000, " ".join(original))]
    for i in range(400):
        changed = {(i * 7 + k * 60 + i // 60 * k * 11) % 296 + 2 for k in range(5)}
        rows.append((i, " ".join(f"new{i}" if k in changed else w for k, w in enumerate(original))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.group_id for r in near_duplicates.group(docs).collect()} == {0}
    # The same in many small blocks.
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 100_000)
    assert {r.group_id for r in near_duplicates.group(docs).collect()} == {0}


def test_groups_equal_those_of_all_similar_pairs(spark):
    # Made-up texts: some repeat a line many times, and each has copies with more and more words changed.
    draw, texts = random.Random(2), []
    for i in range(12):
        line = [f"t{i}line{k}" for k in range(12)]
        words = line * draw.choice([0, 0, 20, 60]) + [f"t{i}w{k}" for k in range(draw.choice([40, 150]))]
        for changed in (0, 1, 2, 4, 9):
            new = set(draw.sample(range(len(words)), changed))
            texts.append(" ".join(f"new{len(texts)}" if k in new else w for k, w in enumerate(words)))
        texts.append(" ".join(line * 40 + [f"other{i}w{k}" for k in range(40)]))
    bags = [collections.Counter(tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)) for t in texts]
    least = list(range(len(texts)))
    for a, x in enumerate(bags):
        for b, y in enumerate(bags[:a]):
            if len(x.keys() & y.keys()) >= 0.8 * len(x.keys() | y.keys()) or (x & y).total() >= 0.8 * (x | y).total():
                old, new = max(least[a], least[b]), min(least[a], least[b])
                least = [new if g == old else g for g in least]
    found = near_duplicates.group(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in found.collect()} == dict(enumerate(least))


def test_components_join_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 51)], "a long, b long")
    found = {r.doc_id: r.group_id for r in near_duplicates.components(links).collect()}
    assert found == {**dict.fromkeys(range(21), 0), 50: 50, 51: 50}


def test_edited_benchmark_items_are_found(spark, docs, empty):
    item = " ".join(f"word{i}" for i in range(40, 80))
    edited = item.replace("word45 ", "").replace("word70", "new words")
    items = spark.createDataFrame([(1, item), (2, edited), (3, None), (4, "nothing like it here")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {(d, i) for d in (4, 5, 6) for i in (1, 2)}
    assert found[4, 1] == 1.0 and 0.8 < found[4, 2] < 1.0
    assert decontamination.find_leaks(empty, items).count() == decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_an_edited_item_is_found_in_any_number_of_documents(spark):
    item = [f"word{i}" for i in range(40)]
    edited = " ".join("other" if i % 5 == 2 else w for i, w in enumerate(item))
    copies = spark.createDataFrame([(i, f"before {i} {edited} after") for i in range(60)], "doc_id long, text string")
    found = decontamination.find_leaks(copies, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.score for r in found} == dict.fromkeys(range(60), 0.7)


def aligned_share(item, text):
    """Smith-Waterman by the book: the best local alignment's share of a perfect one."""
    item, text = ([w for w in re.split(r"[\W_]+", t.lower()) if w] for t in (item, text))
    above, best = [0.0] * (len(text) + 1), 0.0
    for word in item:
        row = [0.0]
        for j, other in enumerate(text):
            row.append(max(0.0, above[j] + (1 if word == other else -0.5), above[j + 1] - 0.5, row[j] - 0.5))
        above, best = row, max(best, *row)
    return best / len(item)


def test_leaks_equal_plain_alignment_of_every_pair(spark):
    # Made-up items and edited copies of them, among common words that all share.
    draw = random.Random(1)
    items = [[draw.choice(["the", "of", "and", f"w{draw.randrange(300)}"]) for _ in range(40)] for _ in range(8)]
    copies = [lambda w: " ".join(w).upper(), ", ".join, lambda w: " ".join("new" if i % 3 == 2 else x for i, x in enumerate(w)),
              lambda w: " ".join(x for i, x in enumerate(w) if i % 5), lambda w: " extra ".join(" ".join(w[i:i + 2]) for i in range(0, 40, 2)),
              lambda w: " ".join(w[:18]), lambda w: " ".join(w[::-1])]
    texts = [" ".join(draw.choices(["the", "of", "and", "so"], k=30)) + " " + edit(w) + " the end of it" for w in items for edit in copies]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    shares = {(d, i): aligned_share(" ".join(w), text) for d, text in enumerate(texts) for i, w in enumerate(items)}
    assert {(r.doc_id, r.item_id): r.score for r in found.collect()} == {k: v for k, v in shares.items() if v >= 0.5}
    assert all(shares[7 * i + k, i] >= 0.5 for i in range(8) for k in range(5))


def test_personal_data_is_found_and_masked(docs, empty):
    spans = {i: [(personal_data.KINDS[s[0]], s[1], s[2]) for s in r.spans] for i, r in by_id(personal_data.find(docs)).items()}
    text = TEXTS[9]
    assert spans.pop(9) == [("email", text.index("a.b"), len(text)), ("phone", 5, 22)]
    assert not any(spans.values())
    masked = by_id(personal_data.mask(docs))
    assert masked[9].text == "Call <phone> or write to <email>" and masked[9].n_chars == 32
    assert masked[0].text is None and masked[4].text == STORY and masked[4].spans == "clash"
    assert personal_data.find(empty).count() == personal_data.mask(empty).count() == 0


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up addresses and numbers; the counts differ, so none can stand for another.
    texts = {1: "a@b.example, c@d.example and e@f.example", 2: "10.0.0.1 then 10.0.0.2", 3: "4111 1111 1111 1111",
             4: "+1 802 555 9869 or x@y.example", 5: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = by_id(queries.personal_data_spans(spark, str(tmp_path)))
    assert {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in rows.items()} == {
        1: (3, 0, 0, 0), 2: (0, 2, 0, 0), 3: (0, 0, 1, 0), 4: (1, 0, 0, 1), 5: (0, 0, 0, 0)}


def test_byte_bpe_equals_its_library_and_decodes_to_the_text(docs, empty):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PIECE, mergeable_ranks=byte_bpe.encoder(ranks).ranks, special_tokens={})
    for i, row in by_id(byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)).items():
        assert memoryview(bytes(row.token_ids)).cast("I").tolist() == library.encode_ordinary(TEXTS[i] or "")
        assert bytes(row.decoded).decode() == (TEXTS[i] or "")
    assert byte_bpe.encode_documents(empty, ranks).count() == 0


def test_token_counts_equal_their_library(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for i, row in by_id(token_counts.count_tokens(docs, path)).items():
        assert row.n_tokens == len(library.encode(TEXTS[i] or "", add_special_tokens=False).ids)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_language_model_scores_common_pairs_higher(docs, empty):
    found = by_id(language_model.score(docs))
    assert found[0].mean_log_score is None and found[4].n_words == 120
    assert found[7].mean_log_score > found[4].mean_log_score > found[10].mean_log_score
    assert language_model.score(empty).count() == 0


def test_language_model_keeps_rare_counts_of_a_large_corpus(spark):
    rows = [(0, "x " * 3_000_000), (1, "a b"), (2, "a b"), (3, "a c"), (4, ""), (5, None), (6, " \n")] + [(7 + i, "") for i in range(500)]
    found = by_id(language_model.score(spark.createDataFrame(rows, "doc_id long, text string")))
    first = math.log(0.4 * 3 / 3_000_006)
    assert found[1].log_score == pytest.approx(first + math.log(2 / 3), rel=1e-9)
    assert found[3].log_score == pytest.approx(first + math.log(1 / 3), rel=1e-9)


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<html><head><title>T</title></head><body><nav><ul><li>Home<li>News</ul></nav><article><h1>A &amp; B</h1>{}"
            "<form>Search</form><div class='comments'><p>First!</p></div></article><aside>More</aside></body></html>")
    rows = [(1, "http://a.example/1", page.format("<p>One\n <b>t</b>wo<p>three<script>x='</p>'</script>")),
            (2, "http://a.example/2", page.format("<p>four<br>five")), (3, None, None),
            (4, "http://b.example/", "<body><div id=menu>Menu</div><div>Only text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert found == {1: "A & B One two three", 2: "A & B four five", 3: "", 4: "Only text"}
    assert page_text.extract(pages.limit(0)).count() == 0


def test_text_that_all_pages_of_a_host_share_is_no_main_text(spark):
    # Made-up hosts: one with a menu in a plain element, one with two templates, one whose pages are copies.
    plain = "<body><div>Home <a href='/'>News</a></div><div>{}</div>{}<div><p>All rights reserved</p></div></body>"
    pages = {1: ("menu", plain.format("Real story A", "")), 2: ("menu", plain.format("Other story B", "<p>more<p>and more")),
             3: ("menu", plain.format("Third story C", "<p>a little")), 4: ("menu", plain.format("Third story C", "<p>a little")),
             5: ("two", "<body><article><p>In an article</p></article></body>"), 6: ("two", "<body><div><p>In none</p></div></body>"),
             7: ("same", "<p>Only this"), 8: ("same", "<p>Only this"), 9: ("long", "<div><p>x</div><h2>y</h2>" * 20_000)}
    rows = [(i, f"http://{host}.example/{i}", html, "clash", "clash") for i, (host, html) in pages.items()]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, host string, wrapper string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        1: "Real story A", 2: "Other story B more and more", 3: "Third story C a little", 4: "Third story C a little",
        5: "In an article", 6: "In none", 7: "Only this", 8: "Only this", 9: " ".join(["x y"] * 20_000)}


def test_classifiers_learn_and_accept_odd_input(spark, docs, empty):
    # Made-up labelled rows; 'vile' stands for an insult.
    rows = [(i, f"a calm word number {i} and more of it", 0) for i in range(60)]
    rows += [(100 + i, f"a vile{i} word number {i} and vilest of it", 1) for i in range(60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = known.select("doc_id", "label")
    grades = by_id(toxicity.score(known, toxicity.fit(known, labels)))
    assert all(grades[i].toxic == bool(label) for i, _, label in rows)
    scores = by_id(quality_classifier.score(known, quality_classifier.fit(known, labels)))
    assert min(scores[i].score for i, _, y in rows if y) > max(scores[i].score for i, _, y in rows if not y)
    for module in (toxicity, quality_classifier):
        model = module.fit(docs, labels.limit(0))
        assert module.score(docs, model).count() == len(TEXTS) and module.score(empty, model).count() == 0
