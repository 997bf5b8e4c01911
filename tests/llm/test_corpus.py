"""The corpus operators against brute-force versions, round trips and odd rows.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from omnimetrics.llm import (
    decontamination,
    exact_dedup,
    language_model,
    mixing,
    near_duplicates,
    quality,
    sharding,
    similar_lines,
    warc,
)
from omnimetrics.llm.common import new_folder, written
from omnimetrics.llm.components import connected_components
from omnimetrics.llm.gated_network import Network
from omnimetrics.llm.html_text import main_text

DOCS = "doc_id bigint, text string, source string, kept string"
WORDS = [a + b for a in "ba de fi go ku la".split() for b in "mer nil sot tav zun".split()]


def texts(n: int, seed: int = 1) -> list[str | None]:
    """Random texts with copies, near copies, blanks, a null and one very long text."""
    rng = random.Random(seed)
    made: list[str | None] = [None, "", " \n\t ", " ".join(rng.choices(WORDS, k=20_000))]
    while len(made) < n:
        if len(made) > 8 and rng.random() < 0.4:
            words = (rng.choice(made[4:]) or "").split(" ")
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            made.append(" ".join(words) + " " * rng.randrange(2))
        else:
            made.append("\n".join(" ".join(rng.choices(WORDS, k=rng.randint(1, 30)))
                                  for _ in range(rng.randint(1, 4))))
    return made


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts(150))]
    return spark.createDataFrame(rows, DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates_keep_the_longest_original(spark, docs):
    index = exact_dedup.DigestIndex(spark, new_folder(spark, "index"), 4)
    found = {r["doc_id"]: r for r in index.add(docs).collect()}
    groups: dict[str, list] = {}
    for r in docs.collect():
        groups.setdefault("".join((r["text"] or "").split()), []).append(r)
    for text, rows in groups.items():
        best = min(rows, key=lambda r: (-len(r["text"] or ""), r["doc_id"]))["doc_id"]
        for r in rows:
            got = found[r["doc_id"]]
            assert (got["keep_id"], got["group_size"], got["kept"]) == (
                best, len(rows), r["doc_id"] == best)
            assert got["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    later = index.add(docs.withColumn("doc_id", F.col("doc_id") + 1000))
    assert later.where("kept").isEmpty()
    assert index.add(docs).where("kept").count() == len(groups)


def test_shards_fit_and_hold_every_row(spark, docs, empty):
    repeated = docs.unionByName(docs.where("doc_id = 9").crossJoin(spark.range(300)).drop("id"))
    rows = sharding.assign_shards(repeated, 3000).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in repeated.collect())
    shards: dict[str, list] = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r["n_bytes"])
    assert len(shards) > 5
    assert all(sum(x) <= 3000 or len(x) == 1 for x in shards.values())
    assert sharding.assign_shards(empty, 3000).isEmpty()


def test_mixing_deviates_by_less_than_a_block(docs, empty):
    shares = [50, 30, 13, 7]
    placed = mixing.period(shares)
    assert sorted(itertools.chain(*placed)) == list(range(100))
    for share, slots in zip(shares, placed, strict=True):
        for t in range(101):
            assert abs(sum(s < t for s in slots) - share * t / 100) < 1
    rows = mixing.mix(docs, {"s0": 3, "s1": 1, None: 1}, block_docs=2, slots=10).collect()
    assert {r["doc_id"] for r in rows} == set(range(150))
    assert len({r["position"] for r in rows}) == len(rows)
    assert mixing.mix(empty, {None: 1}).isEmpty()


def test_mixing_follows_the_weights_passed_in(docs):
    hot = [0.4995, *[0.001001] * 500]
    for weights, slots in (([0.9, 0.1], 1000), ([3, 1, 1], 10), ([1, 2], 10), (hot, 1000), ([5000, 1], 10)):
        shares = mixing.whole_shares(weights, slots)
        assert sum(shares) >= slots and min(shares) > 0
        assert all(abs(n - w / sum(weights) * sum(shares)) < 1 for n, w in zip(shares, weights, strict=True))
    assert mixing.whole_shares([0.9, 0.1], 1000) == [900, 100]
    weights = {"s0": 3, "s1": 1, None: 1}
    rows = mixing.mix(docs, weights, block_docs=2, slots=10).collect()
    owner = {r["slot"]: r["source"] if r["source"] in weights else None for r in rows}
    assert sorted(owner) == list(range(len(owner)))
    for source, weight in weights.items():
        for t in range(len(owner) + 1):
            assert abs(sum(owner[s] == source for s in range(t)) - weight / 5 * t) < 1


def test_mixed_sources_are_written_in_their_order(spark, docs):
    ordered = mixing.mix(docs, mixing.smoothed_weights(docs)).orderBy("position").collect()
    found = written(corpus_pipeline.mix_sources(spark, docs, "").coalesce(1), "mixed")
    assert found.columns == docs.columns
    assert [r["doc_id"] for r in found.collect()] == [r["doc_id"] for r in ordered]


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a/ b", "x" * 200), (2, None, "x" * 200), (3, "", None), (4, "u", "é\r\n\r\n<p>"),
             (5, "u", "short"), (6, "u", "short")]
    files = warc.write_archives(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"),
        new_folder(spark, "warc"))
    found = {r["page_id"]: r for r in warc.read_archives(files).collect()}
    assert len(found) == 6 and found[2]["refers_to"] == 1 and found[2]["record_type"] == "revisit"
    for i, _, html in pages:
        data = (html or "").encode()
        assert found[i]["payload_bytes"] == len(data)
        assert found[i]["payload_digest"] == hashlib.sha256(data).hexdigest()
        assert i == 2 or bytes(found[i]["payload"]) == data


def test_damaged_record_is_refused():
    data = warc.record(1, "u", b"page", hashlib.sha256(b"page").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert warc.parse(data)[0]["warc-type"] == "response"
    with pytest.raises(ValueError, match="digest"):
        warc.parse(data.replace(b"page\r\n\r\n", b"pagf\r\n\r\n"))


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=x>Home</a></nav>
      <div class="ad">Buy now, really, now.</div><div class="content"><h1>A &amp; B</h1><p>One,
      <b>t</b>wo&nbsp;three.<p>Four.</div><div id="comments"><p>Nice, nice.</div><footer>F</footer>
      <script>if (a < b) "</p>"</script></body></html>"""
    assert main_text(page) == "A & B\n\nOne, two three.\n\nFour."
    assert main_text("") == "" and main_text("<nav>x</nav>") == ""


def test_weight_of_text_outdoes_names():
    parts = [f"Part {i} of the text, with marks." for i in range(6)]
    text, whole = "".join(f"<p>{x}</p>" for x in parts), "\n\n".join(parts)
    beside = "<nav><a href=x>Home</a></nav><div class=ad>Buy now.</div><div class=sidebar><p>Other<p>Old</div>"
    assert main_text(f"<body><form action=x>{beside}<div>{text}</div></form></body>") == whole
    assert main_text(f"<div class='layout sidebar-left'>{beside}<div>{text}</div></div>") == whole
    teaser = "<article><h2>Teaser</h2><p>Read this.</p></article>"
    assert main_text(f"<body>{beside}{teaser}<div>{text}</div></body>") == whole
    assert main_text(f"<body>{beside}<article><p>One, two.</p></article></body>") == "One, two."


def test_tags_end_after_long_attribute_values():
    data = "<nav class='ad' style='display:none'></article>" * 1000
    page = f'<article data-state="{data}"><p>One, two.<p title=it\'s>Three.</article>'
    assert main_text(page) == "One, two.\n\nThree."
    assert main_text('<article><p id="x>One, two.</article>') == "One, two."
    assert main_text("<article><p>One, two.</p>" + "<a b='>" * 50_001) == "One, two."


def test_main_text_keeps_text_at_any_depth():
    parts = [f"Part {i}, with text." for i in range(300)]
    assert main_text("<article>" + "".join(f"<div><p>{x}</p>" for x in parts)) == "\n\n".join(parts)


def test_main_text_keeps_every_section():
    text = lambda n, k: [f"Section {n}, part {i}: some longer text, with marks." for i in range(k)]
    paragraphs = lambda parts: "".join(f"<p>{x}</p>" for x in parts)
    first, second, third = text(1, 9), text(2, 4), text(3, 1)
    whole = "\n\n".join(first + second + third)
    menu = "<div><ul><li><a href=x>Home</a><li><a href=y>All pages</a></ul></div>"
    for tag in ("section", "div"):
        parts = "".join(f"<{tag}>{paragraphs(x)}</{tag}>" for x in (first, second, third))
        assert main_text(f"<body>{menu}<div>{parts}</div>{menu}</body>") == whole
    articles = "".join(f"<article>{paragraphs(x)}</article>" for x in (first, second, third))
    assert main_text(f"<body>{menu}<main><h1>Title</h1>{articles}</main></body>") == f"Title\n\n{whole}"


def test_quality_is_learned(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(w + "#" * (i % 2) for w in rng.choices(WORDS, k=rng.randint(5, 90))), 1 - i % 2)
            for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    stats = quality.text_statistics(df)
    model = quality.fit(stats.where("doc_id < 150").join(df.select("doc_id", "label"), "doc_id"))
    scores = {r["doc_id"]: r["score"] for r in quality.score(stats, model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(150, 200))
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    assert all(0 <= r["score"] <= 1 for r in quality.score(quality.text_statistics(blank), model).collect())


def test_counts_score_equals_brute_force(docs):
    rows = language_model.score_documents(docs, F.col("doc_id") % 3 > 0).collect()
    tokens = {r["doc_id"]: [*(r["text"] or "").lower().split(), ""] for r in docs.collect()}
    seen = Counter(w for i, x in tokens.items() if i % 3 for w in x)
    scale = sum(seen.values()) + 0.5 * (len(seen) + 1)
    assert len(rows) == 150
    for r in rows:
        own = tokens[r["doc_id"]]
        assert r["n_tokens"] == len(own) and r["n_known"] == sum(w in seen for w in own)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 0.5) / scale) for w in own))
        assert r["score"] < 0


def test_network_learns_from_every_training_document(spark, monkeypatch):
    learned = []

    def train_network(docs, numbers, counts):
        learned.append(docs.count())
        return Network.initial(counts)

    monkeypatch.setattr(language_model, "train_network", train_network)
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    language_model.score_documents(many, F.col("doc_id") % 4 > 0)
    assert learned == [15_000]


def test_order_counts_for_words_beyond_the_most_frequent(spark):
    common = " ".join(f"c{i}" for i in range(1100))
    rows = [(i, f"{common} {common} left right") for i in range(150)]
    rows += [(1000, "left right"), (1001, "right left")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in language_model.score_documents(df, F.col("doc_id") < 1000).collect()}
    assert found[1000]["base_score"] == pytest.approx(found[1001]["base_score"])
    assert found[1000]["score"] > found[1001]["score"] + 0.001


def test_near_duplicates_equal_brute_force(docs, empty):
    grams = {}
    for r in docs.collect():
        w = (r["text"] or "").split()
        grams[r["doc_id"]] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in grams}
    for a, b in itertools.combinations(sorted(grams), 2):
        x, y = grams[a], grams[b]
        if x == y or x & y and len(x & y) >= 0.8 * len(x | y):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == group
    assert near_duplicates.near_duplicates(empty).isEmpty()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (7, 7)], "a int, b int")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_benchmark_items_are_found(spark, docs, empty):
    rng = random.Random(5)
    items = [(k, " ".join(f"{w}{k}" for w in rng.choices(WORDS, k=12 + k)), None) for k in range(9)]
    table = spark.createDataFrame([*items, (99, None, None)], "item_id bigint, question string, answer string")
    leaks = spark.createDataFrame(
        [(1000 + k, f"{'pad ' * 50 * k}{q.upper()} more", None, None) for k, q, _ in items], DOCS)
    found = decontamination.contaminated(docs.unionByName(leaks), table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1000 + k, k) for k in range(9)}
    assert decontamination.contaminated(empty, table).isEmpty()
    assert decontamination.contaminated(docs, table.limit(0)).isEmpty()


def test_benchmark_scores_equal_a_plain_search_however_items_are_grouped(spark, monkeypatch):
    rng = random.Random(6)
    items = [(k, " ".join(rng.choices(WORDS, k=rng.randint(6, 14))), rng.choice(["", " ".join(rng.choices(WORDS, k=3))]))
             for k in range(60)]
    texts = [f"{q} {a if k % 3 else ''} {rng.choice(WORDS)}" for k, q, a in items]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    words = [f"{q} {a}".split() for _, q, a in items]
    mean = sum(map(len, words)) / len(words)
    found = Counter(w for x in words for w in set(x))
    grams = lambda x, n: {tuple(x[i:i + n]) for i in range(len(x) - n + 1)}
    expected = {}
    for doc, text in enumerate(texts):
        own = text.split()
        for (k, *parts), x in zip(items, words, strict=True):
            weight = {w: math.log1p((len(words) - found[w] + 0.5) / (found[w] + 0.5)) * n * 2.2
                      / (n + 1.2 * (0.25 + 0.75 * len(x) / mean)) for w, n in Counter(x).items()}
            score = sum(weight[w] for w in set(own) & set(weight)) / sum(weight.values())
            shares = [len(g & grams(own, n)) / len(g) for p in parts if p
                      for n in [min(5, len(p.split()))] for g in [grams(p.split(), n)]]
            if score >= 0.6 and min(shares) >= 0.6:
                expected[doc, k] = pytest.approx(score)
    assert len(expected) > 40
    for size, limit in ((256, 2 << 20), (7, 2 << 20), (256, 1500)):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        monkeypatch.setattr(decontamination, "INDEX_BYTES", limit)
        table = spark.createDataFrame(rng.sample(items, 60), "item_id bigint, question string, answer string")
        assert {(r[0], r[1]): r[2] for r in decontamination.contaminated(df, table).collect()} == expected


def test_repeated_lines_equal_brute_force(docs):
    earlier, expected = [], set()
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        for i, line in enumerate((r["text"] or "").split("\n")):
            if own := set(line.split()):
                if any(len(own & x) >= 0.8 * len(own | x) for x in earlier):
                    expected.add((r["doc_id"], i))
                earlier.append(own)
    assert {(r[0], r[1]) for r in similar_lines.repeated_lines(docs).collect()} == expected


def test_long_lines_that_share_rare_words_are_not_paired(spark, monkeypatch):
    # Made-up lines of 150 words, of which each two share four rare ones.
    rng, pairs = random.Random(5), []
    rows = [(i, " ".join([f"rare{k}" for k in range(4)] + [f"w{rng.randrange(3000)}" for _ in range(150)]))
            for i in range(80)]
    rows.append((80, rows[0][1] + " more"))

    def spied(df, name):
        table = written(df, name)
        pairs.extend(table.collect() if name == "line-pairs" else [])
        return table

    monkeypatch.setattr(similar_lines, "written", spied)
    found = similar_lines.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [tuple(r) for r in found.collect()] == [(80, 0)]
    assert len(pairs) < 30
