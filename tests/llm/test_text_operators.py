"""Text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clientele.llm import (
    byte_bpe,
    byte_ppm,
    language_profiles,
    mixing,
    ngram_join,
    quality_trees,
    repeated_passages,
    toxicity,
    url_templates,
    winnowing,
)
from clientele.llm.queries import page_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, Notes string"


def made_up_texts(seed=1, n=60):
    """Random prose with exact and near copies, shared passages, nulls and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 7))) for _ in range(3000)]
    prose = lambda k: " ".join(rng.choices(words, k=k))
    passage = prose(120)
    texts = [prose(rng.randint(30, 300)) for _ in range(n)]
    texts += [texts[0], texts[1], texts[0] + " end", texts[2].replace(" ", "  ", 3)]
    texts += [f"{prose(20)} {passage} {prose(i + 5)}" for i in range(4)]
    return texts + [None, "", " \n", "one", "One", "a" * 3000, "ab " * 400, "\U0001F600'll don't  x"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def as_bytes(text):
    return (text or "").encode()


def test_near_duplicates_equal_brute_force(docs, empty, texts):
    sets = []
    for text in texts:
        w = as_bytes(text).lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 90 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in ngram_join.similar_classes(docs, 3, 90).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in range(len(texts))}
    assert ngram_join.similar_classes(empty).count() == 0


def test_near_duplicates_merge_tables_at_every_size(docs):
    plan = ngram_join.similar_classes(docs, 3, 90)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_more_frequent_bins_rank_higher():
    levels = ngram_join._levels(np.array([[0, 1, 1, 9], [0, 5, 0, 40_000]], "<u2"))
    assert levels[[1, 2, 5, 3, 7]].tolist() == [0, 0, 102, 153, 204]


def test_repeated_passages_equal_brute_force(docs, empty, texts):
    size, data = 400, [as_bytes(t) for t in texts]
    counts = Counter(t[i:i + size] for t in data for i in range(len(t) - size + 1))
    expected = {}
    for n, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - size + 1):
            if counts[t[i:i + size]] > 1:
                gone[i:i + size] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected[n] = (len(t), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    got = repeated_passages.removal_report(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in got} == expected
    cut = repeated_passages.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(texts)
    assert repeated_passages.removal_report(empty).count() == 0


def test_repeated_passages_with_repeated_and_missing_ids(spark):
    """Ids don't identify texts here: two texts share one, two rows have none."""
    rng = random.Random(5)
    shared, *alone = ["".join(rng.choices("abcdef ", k=1200)) for _ in range(4)]
    rows = [(1, alone[0]), (1, alone[1] + shared), (None, shared + alone[2]), (None, None), (2, "short"), (2, "short")]
    got = repeated_passages.removal_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got) == [
        (0, 0, 0, 0), (0, 2400, 1200, 1), (1, 1200, 0, 0), (1, 2400, 1200, 1), (2, 5, 0, 0), (2, 5, 0, 0)]


def test_byte_bpe_round_trip_equals_library(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        lines = file.read()
    ranks = byte_bpe.parse_ranks(lines)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    odd = ["".join(rng.choices(["'", "s", "re", " ", "\n", "1", "é", "!", "\x85", "　"], k=9)) for _ in range(3000)]
    decode = {rank: token for token, rank in ranks.items()}
    for text, (data, ids, _) in zip(odd, byte_bpe.encode_texts(odd, byte_bpe.Encoder(ranks))):
        ids = np.frombuffer(ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text) and b"".join(decode[i] for i in ids) == data
    for row in byte_bpe.encode(docs, lines).collect():
        ids = np.frombuffer(bytes(row["ids"]), "<u4").tolist()
        assert ids == library.encode_ordinary(texts[row["doc_id"]] or "")


def test_fingerprints(docs, empty, texts):
    rows = {r["doc_id"]: r for r in winnowing.compare_with_edits(docs).collect()}
    assert len(rows) == len(texts) and rows[0]["fingerprint"] == rows[60]["fingerprint"]
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_next"] <= 1
    assert winnowing.compare_with_edits(empty).count() == 0


def test_word_model_and_normalised_byte_model(spark, docs, texts):
    words = Counter(w for t in texts for w in as_bytes(t).lower().split())
    total, distinct = sum(words.values()) + len(texts), len(words) + 1
    got = {r["doc_id"]: r for r in byte_ppm.score_texts(docs, docs).collect()}
    for i, text in enumerate(texts):
        tokens = as_bytes(text).lower().split()
        base = sum(np.log10(words[w] + 1) for w in tokens) + np.log10(len(texts) + 1)
        assert got[i]["base_score"] == pytest.approx(base - (len(tokens) + 1) * np.log10(total + distinct + 1))
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(tokens) + 1,) * 2
    grams, counts = np.unique(byte_ppm.byte_grams([as_bytes(t) for t in texts]), return_counts=True)
    following = (np.int64(int.from_bytes(b"abcde", "big")) << 8) | np.arange(256)
    rows = [(g, n, 0) for g, n in zip(grams.tolist(), counts.tolist())] + [(g, 0, 1) for g in following.tolist()]
    scored = byte_ppm.score_grams(spark.createDataFrame(rows, "gram long, n long, uses long")).where("uses > 0").collect()
    assert len(scored) == 256 and sum(10 ** r["score"] for r in scored) == pytest.approx(1, abs=1e-5)


def byte_model_by_hand(training, order=5):
    """Score of a text by partial matches, from nested dictionaries over the whole training text."""
    edge, known = b"\xff", {}
    for text in training:
        data = edge * order + text + edge
        for i in range(order, len(data)):
            for k in range(order + 1):
                known.setdefault(data[i - k:i], Counter())[data[i]] += 1

    def chance(context, byte):
        return known[context][byte] / (known[context].total() + len(known[context]))

    def log10(context, byte):
        seen = known.get(context, {})
        if byte in seen:
            return np.log10(chance(context, byte))
        below = sum(chance(context[1:], b) if context else 1 / 256 for b in seen)
        leave = np.log10(len(seen) / (seen.total() + len(seen)) / (1 - below)) if seen else 0
        return leave + (log10(context[1:], byte) if context else -np.log10(256))

    def score(text):
        data = edge * order + text + edge
        return sum(log10(data[i - order:i], data[i]) for i in range(order, len(data)))

    return score


@pytest.mark.parametrize("common", [2_000_000, 40])
def test_byte_model_keeps_every_context(docs, texts, monkeypatch, common):
    """Scores rest on all contexts, however few of them fit into a task's memory."""
    monkeypatch.setattr(byte_ppm, "MAX_COMMON_GRAMS", common)
    by_hand = byte_model_by_hand([as_bytes(t).lower() for t in texts[:30]])
    got = {r["doc_id"]: r["score"] for r in byte_ppm.score_texts(docs, docs.where("doc_id < 30")).collect()}
    assert got == {i: pytest.approx(by_hand(as_bytes(t).lower())) for i, t in enumerate(texts)}


def test_language_identification(spark):
    rng = random.Random(2)
    words = {"aa": ["tion", "the", "and"], "bb": ["schen", "der", "ung"]}
    rows = [(i, " ".join(rng.choices(words[k], k=40)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame([*rows, (90, None, None), (91, "12 !", "aa")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in
             language_profiles.identify(docs, language_profiles.learn_profiles(docs)).collect()}
    assert found == {**{i: k for i, _, k in rows}, 90: "und", 91: "und"}


def test_quality_counts_and_monotonic_trees(spark, docs, empty):
    assert quality_trees.text_statistics("a b c a b c\nx #$\n\nx #$")[:5] == (10, 12, 4, 1, 6)
    rng = np.random.default_rng(0)
    rows = rng.random((2000, 2))
    labels = (rows[:, 0] + 0.3 * rng.standard_normal(2000) < 0.5).astype(float)
    trees = quality_trees.fit_trees(rows, labels, np.array([-1, 0]))
    line = np.stack([np.linspace(0, 1, 50), np.full(50, 0.5)], axis=1)
    assert (np.diff(trees.scores(line)) <= 1e-12).all() and trees.scores(line)[0] > 0.8
    unlabelled = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_trees.judge_quality(docs, unlabelled).where("kept = base_failed").count() == 0
    assert quality_trees.judge_quality(empty, unlabelled).count() == 0


def test_toxicity_finds_marked_words(spark):
    rng = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=40) + (["badword"] if i % 8 == 0 else [])), int(i % 8 == 0))
            for i in range(800)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id < 400"), labels)
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert got == {**{i: y for i, _, y in rows}, 900: 0}


def test_mix_moves_shortages_to_siblings_first(spark, docs, empty):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, capacity long")
    got = mixing.leaf_budgets(leaves, ["top", "leaf"], {}, 200)
    assert {r["leaf"]: round(r["budget"], 6) for r in got.collect()} == {"x": 10, "y": 90, "z": 100}
    levels = {"language": F.col("lang"), "source": F.col("source")}
    once = mixing.draw(docs, levels, {}, budget_share=0.5, max_epochs=1)
    tokens = docs.select(F.sum(mixing.word_tokens(F.col("text")))).first()[0]
    assert once.groupBy("doc_id").count().where("count > 1").count() == 0
    assert 0.5 * tokens <= once.select(F.sum("_tokens")).first()[0] <= 0.5 * tokens + 6 * 401
    assert mixing.draw(empty, levels, {}).count() == 0


def test_url_rules_and_templates(spark):
    urls = ["http://A.net/x?q", "http://m.example.net/en/1", "http://example.com/de/2", "http://w.org/fr/3",
            None, "no url", "http://xnet/y", "http://a.net"]
    good, bad = ([f"http://site.io/{kind}/{i}" for i in range(60)] for kind in ("news", "junk"))
    rows = [(i, u, bool(u and "junk" in u)) for i, u in enumerate(urls + good + bad)]
    pages = spark.createDataFrame(rows, "page_id long, url string, poor boolean")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    got = {r["page_id"]: r for r in url_templates.judge_urls(pages, rules, F.col("poor")).collect()}
    assert [got[i]["rule"] for i in range(8)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None]
    assert (got[0]["host"], got[0]["path"], got[4]["host"], got[7]["path"]) == ("a.net", "/x", "", "")
    assert {got[8 + i]["verdict"] for i in range(60)} == {"allow"}
    assert {got[68 + i]["verdict"] for i in range(60)} == {"block"}


@pytest.mark.parametrize("renamed", [False, True])
def test_pages_are_judged_by_their_text_not_their_host(spark, tmp_path, renamed):
    """Made-up documents teach that "vile" texts are toxic; one site is full of them."""
    rng = random.Random(3)
    text = lambda vile: " ".join([random_words(rng, 80), *["vile scum"] * vile])
    docs = [(i, text(i % 10 == 0), "en", "s") for i in range(600)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    names = [f"site{i}" for i in range(8)]
    poor = "site3" if renamed else "casino-win"
    names[3] = poor
    rows = [(i, f"http://{names[i % 8]}.example.com/en/{i}",
             f"<p class='x'>{text(i % 8 == 3)}</p><footer>{names[i % 8]}.example.com</footer>") for i in range(400)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {(r["host"], r["verdict"]) for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {(f"{n}.example.com", "block" if n == poor else "allow") for n in names}


def test_one_poor_section_among_many_is_blocked(spark):
    """Neither many siblings nor a deep path hide a section that is wholly poor."""
    paths = [(f"s{i % 60}/{i}", i % 60 == 7) for i in range(2400)]
    paths += [(f"deep/b/c/d/e/f/{'junk' if i % 2 else 'news'}/{i}", i % 2 == 1) for i in range(100)]
    rows = [(i, f"http://site.io/{path}", poor) for i, (path, poor) in enumerate(paths)]
    pages = spark.createDataFrame(rows, "page_id long, url string, poor boolean")
    got = {r["page_id"]: r["verdict"] for r in url_templates.judge_urls(pages, {}, F.col("poor")).collect()}
    assert got == {i: "block" if poor else "allow" for i, _, poor in rows}


def test_texts_that_share_eight_words_share_a_hash(spark):
    words = [f"w{i}" for i in range(2000)]
    rng = random.Random(4)
    rows = [(" ".join(rng.choices(words, k=12)), " ".join(rng.choices(words, k=4))) for _ in range(200)]
    both = spark.createDataFrame([(a, " ".join([*a.split()[:8], b])) for a, b in rows], "a string, b string")
    both = winnowing.with_fingerprint(winnowing.with_fingerprint(both, F.col("a"), "x"), F.col("b"), "y")
    assert both.where(~F.arrays_overlap(winnowing.hashes("x"), winnowing.hashes("y"))).count() == 0


def random_words(rng, k):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(k))


def test_pipeline_keeps_one_of_repeated_rows(spark):
    rng = random.Random(6)
    named, unnamed, one, other = (random_words(rng, 100) for _ in range(4))
    rows = [(1, named), (1, named), (None, unnamed), (None, unnamed), (2, one), (2, other), (3, one + " end"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_class(spark, docs, "")
    left = corpus_pipeline.without_repeated_passages(spark, kept, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == sorted([(1, named), (0, unnamed), (2, one), (2, other)])


@pytest.mark.parametrize("letters", [1, 4, 12])
def test_pipeline_cuts_passages_of_over_fifty_words(spark, letters):
    rng = random.Random(7)
    other = lambda n: " ".join(f"w{rng.getrandbits(40)}" for _ in range(n))
    words = ["".join(rng.choices("abcdefgh", k=letters)) for _ in range(51)]
    texts = [f" {other(60)}{mark}{mark.join(words)}{mark}{other(60)} " for mark in ("\n", " ", "  ")]
    texts += [f"{other(60)} {' '.join(words[:50])} {other(9)}", other(70), None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, copies string")
    left = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    passages = [m.join(words) + m for m in ("\n", " ", "  ")] + [None] * 4
    assert {r["doc_id"]: r["text"] for r in left} == {
        i: t.replace(p, "") if p else t for i, (t, p) in enumerate(zip(texts, passages)) if t}


def test_stages_handle_odd_tables(spark):
    """No rows, nulls in every column, and columns named like those the stages use."""
    names = ["row", "copies", "doc", "cut", "epochs", "leaf", "_leaf", "n_tokens", "place"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    rng = random.Random(8)
    rows = [(i, " ".join(random_words(rng, 80).split()), "en", "s", 1, *names) for i in range(8)]
    rows += [(None,) * (5 + len(names)), rows[0]]
    for table in (rows, []):
        docs = spark.createDataFrame(table, schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == spark.createDataFrame([], schema).columns, name
            docs = spark.createDataFrame(docs.collect(), schema)
            assert docs.count() == 0 or bool(table)
        assert corpus_pipeline.encoded(spark, docs, "").count() == docs.count()
        if table:
            assert docs.count() == 8               # the budget of 90 % ends within the last one
