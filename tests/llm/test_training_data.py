"""Training-data operators against plain Python on small rows that the tests make up."""

import itertools
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import katz, repeated_text
from logweave.llm.decontamination import contamination
from logweave.llm.katz import END, PART_BYTES, fit, good_turing, katz_scores, token_parts, tokens_of
from logweave.llm.language import identify_language
from logweave.llm.near_duplicates import near_duplicates
from logweave.llm.packing import closest_fill, load_tokenizer, pack
from logweave.llm.pages import default_tree, extract_main_text, main_text
from logweave.llm.queries import tokenizer_file
from logweave.llm.repetition import quality_rules
from logweave.llm.resampling import resample
from logweave.llm.toxicity import disguised_words, lowest_rows, toxicity, with_plain_marks
from logweave.llm.words import WHITE_SPACE, column_bytes, split
from logweave.session import checkpoint_dir

SCHEMA = "doc_id long, text string, row string, n int"


def made_up(seed: int, n: int) -> list[str]:
    """Invented words, a few of them frequent."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    return [rng.choice(words[:rng.choice([20, 400])]) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated passages and odd rows, with columns named like the operators' own."""
    base = made_up(1, 300)
    near = base[:150] + ["new"] + base[151:]
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(made_up(2, 200) + base[:90]), " ".join(made_up(3, 120)),
             "one two", "", None, "   \n ", "ab " * 300, "x" * 5000, "Ünï çødé 漢字 　 text", " ".join(made_up(4, 4000))]
    rows = [(i, t, "r", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4], (None, " ".join(base), "r", 1), (None, None, None, None)], SCHEMA)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_quality_rules(docs):
    for row in docs.select("text", quality_rules("text").alias("q")).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        hit = {i + j for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for j in range(3)}
        assert (row.q.n_words, row.q.word_chars, row.q.n_repeat_words) == (len(w), sum(map(len, w)), len(hit))
        assert row.q.base_failed == (len(w) < 50 or 2 * len(hit) > len(w))
        assert not (row.q.kept and row.q.base_failed)


def test_contamination(spark, docs):
    base = made_up(1, 300)
    items = spark.createDataFrame([("a", " ".join(base[20:50])), ("b", "One, TWO!"), ("c", None), ("d", ""), (None, "one two")],
                                  "item_id string, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    phrases = [(r.item_id, w[i:i + 13]) for r in items.collect() if (w := words(r.text, pattern))
               for i in range(max(1, len(w) - 12))]
    for row in docs.select("text", contamination("text", items, block_bytes=64).alias("c")).collect():
        w, hit, found = words(row.text, pattern), set(), set()
        for (item, p), i in itertools.product(phrases, range(len(w))):
            if w[i:i + len(p)] == p:
                hit |= set(range(i, i + len(p)))
                found |= {item} - {None}
        assert (row.c.n_words, row.c.n_hit, row.c["items"]) == (len(w), len(hit), sorted(found))


def test_near_duplicates(docs):
    def shingles(text):
        w = words(text)
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    rows = [r for r in docs.collect() if r.doc_id is not None]
    group = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a, b in itertools.combinations(rows, 2):
            x, y = shingles(a.text), shingles(b.text)
            if x and 100 * len(x & y) >= 75 * len(x | y):
                group[a.doc_id] = group[b.doc_id] = min(group[a.doc_id], group[b.doc_id])
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert all(r.kept for r in found if r.doc_id is None)


def test_near_duplicates_behind_unlike_ones(spark):
    """Two alike texts are linked though smaller, less similar ones sit in all of their buckets."""
    rng, form = random.Random(3), [f"w{i}" for i in range(400)]
    texts = []
    for i in range(150):
        cut = rng.randrange(340)
        texts.append(form[:cut] + [f"own{i}x{j}" for j in range(40)] + form[cut + 60:])
    texts += [form + [f"{name}{j}" for j in range(55)] for name in ("one", "two")]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found[151] == found[150] == 150


def test_near_duplicates_with_exact_search(docs):
    assert sorted(near_duplicates(docs, exact=True).collect(), key=str) == sorted(near_duplicates(docs).collect(), key=str)


@pytest.mark.parametrize("part,length", [(1000, 400), (1, 400), (1000, 160), (1, 25)])
def test_repeated_text(docs, monkeypatch, part, length):
    monkeypatch.setattr(repeated_text, "PART", part)
    texts = [(r.text or "").encode() for r in docs.collect()]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for row in repeated_text.remove_repeats(docs, length=length).collect():
        t, gone = (row.text or "").encode(), set()
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        assert (row.repeats.n_bytes, row.repeats.n_removed) == (len(t), len(gone)) and row.n in (1, None)
        assert row.repeats.kept == bytes(b for i, b in enumerate(t) if i not in gone)


def test_repeated_text_keeps_no_large_tables(spark, docs):
    stored = lambda: set(os.listdir(checkpoint_dir(spark).removeprefix("file:")))
    before = stored()
    texts = docs.select(F.struct("doc_id", "text").alias("row"))
    found = repeated_text.remove_repeats(texts, "row.text", length=40)
    assert [name.rsplit("-", 1)[0] for name in stored() - before] == ["repeated-spans"]
    plain = repeated_text.remove_repeats(docs.select("doc_id", "text"), length=40)
    assert sorted(map(repr, found.select("row.*", "repeats").collect())) == sorted(map(repr, plain.collect()))


def test_packing(docs):
    assert closest_fill({700: 1, 400: 1, 200: 2, 100: 1}, 1024) == {700: 1, 200: 1, 100: 1}
    encode = load_tokenizer(tokenizer_file()).encode_ordinary
    rows = pack(docs, tokenizer_file()).collect()
    size = Counter()
    for r in rows:
        size[r.sequence_id] += r.length
    assert all(n == 1024 or n & (n - 1) == 0 for n in size.values())
    for doc in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        pieces = sorted({r.start: bytes(r.tokens) for r in rows if r.doc_id == doc.doc_id}.items())
        if doc.doc_id != 4:  # a repeated row, whose two copies may be cut in different places
            assert b"".join(p for _, p in pieces) == np.array(encode(doc.text or "") + [0], "<u4").tobytes()


def test_packed_ids_are_those_of_the_tokenizers_library(spark):
    """Also where a text holds the mark between texts; each sequence is filled without gaps."""
    from tokenizers import Tokenizer
    texts = ["a<|endoftext|>b", "<|endoftext|>", " <|ENDOFTEXT|> <|endoftext|", "don't  stop\n\n 1234 ünï 漢字 \U0001F600\t.", " ".join(made_up(6, 3000)), ""]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = pack(frame, tokenizer_file()).collect()
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.tokens) for r in pieces) == ids.tobytes() and {r.doc_tokens for r in pieces} == {len(ids)}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length


def test_katz_probabilities(spark, docs):
    model, counts = fit(docs.select("text"), frequent_pair=1e-3)
    p = {r.word: 10 ** float(model.unigram(np.array([r.n]))[0]) for r in counts.collect()}
    assert sum(p.values()) + model.unknown == pytest.approx(1)
    rows = {r.doc_id: r for r in katz_scores(docs, F.lit(True)).collect()}
    tokens = [t for r in docs.collect() for t in [*words(r.text), None]]
    c, n = Counter(tokens), len(tokens)
    for r in docs.where("doc_id is not null").collect():
        base = sum(math.log10((c[t] + 0.1) / (n + 0.1 * (len(c) + 1))) for t in [*words(r.text), None])
        assert rows[r.doc_id].base_score == pytest.approx(base) and rows[r.doc_id].n_tokens == len(words(r.text)) + 1
    assert END in p


def test_texts_are_split_into_tokens_in_small_parts():
    texts = [" ".join(made_up(i, 5000)) for i in range(400)]
    whole, size = split(*column_bytes(pa.array(texts)), WHITE_SPACE, True), max(len(t.encode()) for t in texts)
    tokens, seen = [], 0
    for begin, to, parts in token_parts(pa.array(["cut off", *texts])[1:]):
        for at, words in parts:
            assert begin + at == seen and len(words.data) <= PART_BYTES + size
            seen += words.n_texts
            tokens.append(tokens_of(words)[0])
        assert seen == to
    assert seen == len(texts) and len(tokens) > 5
    assert (np.concatenate(tokens) == tokens_of(whole)[0]).all()


def test_katz_keeps_all_pairs(spark):
    """Pairs that are seen once in a large table count, whichever words and pairs are looked up by a join."""
    rng = random.Random(7)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(300)], range(1, 301), k=3000)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate([*texts, "w1 w2 new w3", "w2 w2"])), "doc_id long, text string")
    tokens = [[None, *t.split(), None] for t in texts]
    one = Counter(w for t in tokens for w in t[1:])
    two = Counter(p for t in tokens for p in zip(t, t[1:]))
    ratio, pair_ratio = (good_turing(Counter(c.values())) for c in (one, two))
    cut = lambda n, r: n * (r[n] if n < len(r) else 1)
    total = sum(one.values())
    low = {w: cut(n, ratio) / (total + 1) for w, n in one.items()}
    kept, seen = Counter(), Counter()
    for (a, b), n in two.items():
        kept[a] += cut(n, pair_ratio) / (one[a] + 1)
        seen[a] += low[b]

    def p(a, b):
        if (a, b) in two:
            return cut(two[a, b], pair_ratio) / (one[a] + 1)
        return low.get(b, 1 - sum(low.values())) * (1 - kept[a]) / (1 - seen[a])

    assert min(two.values()) == 1
    for a in ("w1", None):
        assert sum(p(a, b) for b in [*one, "unknown"]) == pytest.approx(1)
    for limits in ({}, {"frequent_word": 4e-3, "frequent_pair": 1e-4}, {"frequent_word": 1.0}):
        found = katz_scores(docs, F.col("doc_id") < len(texts), **limits).collect()
        for r, text in zip(sorted(found), [*texts, "w1 w2 new w3", "w2 w2"], strict=True):
            t = [None, *text.split(), None]
            assert r.score == pytest.approx(sum(math.log10(p(a, b)) for a, b in zip(t, t[1:])))


def test_katz_tasks_use_one_python_process(spark, monkeypatch):
    """Python steps that follow each other without a shuffle would each hold their own process and arrays."""
    def chained(node):
        steps = max((chained(node.children().apply(i)) for i in range(node.children().size())), default=0)
        return 0 if "Exchange" in node.nodeName() else steps + (node.nodeName() == "MapInArrow")

    found, store = {}, katz.materialize

    def look(df, name, **options):
        found[name] = chained(df._jdf.queryExecution().executedPlan().initialPlan())
        return store(df, name, **options)

    monkeypatch.setattr(katz, "materialize", look)
    fit(spark.createDataFrame([("a b a c",), ("b a",)], "text string"))
    assert found["rare-words-and-pairs"] == 1 and max(found.values()) == 1


def test_language_and_resampling(spark):
    # Invented languages that differ in their letters.
    rng = random.Random(5)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, text("abcd" if i % 2 else "wxyé"), "l1" if i % 2 else "l2") for i in range(80)] + [(90, "12 !", "l1"), (91, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.f.lang for r in docs.select("doc_id", identify_language(docs, F.col("doc_id") < 40).alias("f")).collect()}
    assert all(found[i] == ("l1" if i % 2 else "l2") for i in range(40, 80)) and found[90] == found[91] == "und"
    drawn = resample(docs, docs.where("lang = 'l1'").select("text"), share=0.5).collect()
    assert sum(r.selected for r in drawn) == 41 and sum(r.selected for r in drawn if r.doc_id % 2 and r.doc_id < 80) >= 38


def test_toxicity_sees_through_disguise(spark):
    # "zorbit" stands for an insult; all other words are invented too.
    rows = [(" ".join(made_up(i, 40) + ["zorbit"] * (i % 2)), i % 2) for i in range(120)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    # Also in a word that is too long to be decoded in one go, wherever it stands.
    long = ["a-b-" * n + "z-0-r-b-1-t" + "-b-a" * 30 for n in range(12, 20)]
    probe = ["you z0rbit", "a z o r b i t", "zorrrrbit", "YOU Z0RBIT", *long, "quite fine", "", None]
    score = [r[0] for r in spark.createDataFrame([(p,) for p in probe], "text string").coalesce(1).select(toxicity("text", labelled)).collect()]
    assert min(score[:-3]) > 0.3 > max(score[-3:])


def test_training_sample_is_picked_without_moving_texts(spark):
    texts = [*(f"made-up {i}" for i in range(60)), *["again"] * 30, *["made-up 7"] * 20, "", None, None]
    rows = spark.createDataFrame([(t, i % 3 % 2) for i, t in enumerate(texts)] + [("other", 2)], "text string, y int").repartition(5)
    n = dict(rows.groupBy("y").count().collect())
    for wanted in (1, 9, 20, 33, 200):
        want = [tuple(r) for y in (0, 1) for r in rows.where(f"y = {y}").select("y", F.xxhash64("text"), "text").orderBy(F.xxhash64("text")).limit(wanted).collect()]
        found = lowest_rows(rows, n, wanted).select("y", "hash", "text")
        assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == want
    # No text is repeated here, so none has to be cut off.
    plan = lowest_rows(rows.dropDuplicates(["text"]).localCheckpoint(), n, 9)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "TakeOrdered" not in plan
    assert lowest_rows(rows.limit(0), {}).count() == 0


def test_page_text(spark):
    page = ("<title>t</title><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>Head&amp;line</h1>"
            "<p>Some <b>bo</b>ld\n text<p>More</article><section id=comments><article><p>Nice post!</article></section><footer>c</footer>")
    rows = spark.createDataFrame([(page,), ("",), (None,)], "html string").coalesce(1)
    assert [r[0] for r in rows.select(extract_main_text("html")).collect()] == ["Head&line Some bold text More", "", ""]


def test_disguised_words_beside_symbols():
    # Invented words: look-alike symbols at their edges, and punctuation outside ASCII around them.
    texts = ["@$$orb", '"$orbit', "\u201cz0rbit\u201d", "fine\u2014z0rbit\u2026", "z0rbit\U0001F600", "zorba$$!!", "zorbit!!!", "\u201czorbit\u201d", "zörbit"]
    data, offsets = column_bytes(pa.array(texts))
    data = with_plain_marks(data)
    found = list(disguised_words(data, split(data, offsets, WHITE_SPACE, lower=False)))
    assert found == [(0, b"@$$orb"), (1, b"$orbit"), (2, b"z0rbit"), (3, b"z0rbit"), (4, b"z0rbit"), (5, b"zorba$$")]


def article(*sizes):
    """An invented article and its text, with a paragraph of each size."""
    parts = [" ".join(made_up(size, size)) for size in sizes]
    return "".join(f"<p>{part}</p>" for part in parts), " ".join(parts)


@pytest.mark.parametrize("page", [
    "<article><svg viewBox='0'/>{}</article><svg><text>x</text></svg>", "<article><button>{}</article>",
    "<select><option>One<option>Two<article>{}</article><select><option>x</select>", "<article>{}<svg><text>x</text></svg></article><object>"])
def test_page_text_after_elements_without_end(page):
    html, text = article(40, 25, 60)
    assert main_text(page.format(html), default_tree()) == text


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><article>{}</article></div>", "<div class='has-sidebar'>{}</div>", "<form action=/>{}</form>",
    "<div class=sidebar><main>{}</main></div>", "<div id='main-wrapper'>" + "<ul>" + "<li><a href=/>Link</a></li>" * 5 + "</ul>{}</div>"])
def test_page_text_weighs_names_and_densities(page):
    html, text = article(40, 25, 60)
    assert main_text(page.format(html), default_tree()) == text


@pytest.mark.parametrize("page", [
    "<div class='long-form'>{}</div>", "<div id='content' class='comments-open'>{}</div>", "<div class='search-page'>{}</div>"])
def test_page_text_in_frames_with_misleading_names(page):
    html, text = article(25, 45, 30)
    assert main_text(page.format(html), default_tree()) == text


def test_short_paragraphs_without_names_are_text():
    """Only a short block at the very end is taken for a footer."""
    (html, text), (last, _) = article(6, 9, 7), article(8)
    assert main_text(f"<html><body>{html}{last}</body></html>", default_tree()) == text


@pytest.mark.parametrize("end", ["<a " + " ".join(f'd{i}="{i}"' for i in range(1000)), "<a <b " * 20000, '<a x="' * 20000, "<script " * 20000, "<!" * 20000])
def test_pages_that_end_inside_a_tag_take_no_time(end):
    html, text = article(40, 25, 60)
    begin = time.perf_counter()
    assert main_text(html + end, default_tree()) == text
    assert time.perf_counter() - begin < 2


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == repeated_text.remove_repeats(none).count() == pack(none, tokenizer_file()).count() == 0
    assert none.select(quality_rules("text"), contamination("text", none.select(F.col("row").alias("item_id"), "text"))).count() == 0
    assert none.select(extract_main_text("text"), toxicity("text", none.select("text", F.col("n").alias("toxic")))).count() == 0
    assert none.select(identify_language(none.withColumn("lang", F.col("row")), F.lit(True))).count() == 0
    assert katz_scores(none, F.lit(True)).count() == resample(none, none.select("text")).count() == 0


def test_pipeline_stages_keep_columns(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
