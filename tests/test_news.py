from collections import Counter

from larkspur.operators import news as ops
from larkspur.operators.positions import with_position

# Made-up word files: comments, blank lines, several words per line, odd case.
WORD_LINES = [
    ("entities.txt", 1, ";; entities"), ("entities.txt", 2, "  ACME "),
    ("positive.txt", 1, "  ; comment after spaces"), ("positive.txt", 2, "good\tsharp"),
    ("positive.txt", 3, ""), ("positive.txt", 4, "co-op"),
    ("negative.txt", 1, "bad sharp"), ("negative.txt", 2, "Bad"),
]

BODIES = [
    (1, "Acme is good, good, not bad"),
    (2, "acme a b c d e good"),
    (3, "acme 1 2 3 4 5 6 good"),
    (4, "ACME's sharp"),
    (5, "acme good acme"),
    (6, "42!"),
    (7, None),
]


def _lex(spark):
    lines = spark.createDataFrame(WORD_LINES, "file_name string, line_no int, line string")
    return ops.lexicon(ops.clean_word_lists(lines))


def _articles(spark, source="S", date="2018-03-01T00:00"):
    return spark.createDataFrame([(i, source, date, b) for i, b in BODIES],
                                 "article_id long, source_name string, date_published string, "
                                 "article_body string")


def test_clean_word_lists_keeps_odd_words(spark):
    lines = spark.createDataFrame(WORD_LINES, "file_name string, line_no int, line string")
    got = {(r.list, r.word) for r in ops.clean_word_lists(lines).collect()}
    assert got == {("entity", "acme"), ("positive", "good"), ("positive", "sharp"),
                   ("positive", "co-op"), ("negative", "bad"), ("negative", "sharp")}


def test_entity_mentions_match_the_worked_examples(spark):
    rows = ops.entity_mentions(_articles(spark), _lex(spark)).collect()
    by_article = {}
    for r in rows:
        by_article.setdefault(r.article_id, []).append((r.mention_pos, r.word_pos, r.sentiment))
    assert sorted(by_article[1]) == [(0, 2, 1), (0, 3, 1), (0, 5, -1)]
    assert by_article[2] == [(0, None, 0)]
    assert by_article[3] == [(0, 1, 1)]
    assert by_article[4] == [(0, 2, 1)]
    assert sorted(by_article[5]) == [(0, 1, 1), (2, 1, 1)]
    assert 6 not in by_article and 7 not in by_article


def test_counts_and_totals_agree(spark):
    arts, lex = _articles(spark), _lex(spark)
    counts = {(r.sentiment, r.n) for r in
              ops.sentiment_counts(ops.mention_tallies(arts, lex)).collect()}
    assert counts == {(1, 6), (-1, 1), (0, 1)}
    totals = ops.sentiment_totals(ops.mention_tallies(arts, lex), min_support=1).collect()
    assert [(r.overall_sentiment, r.overall_support) for r in totals] == [(5, 8)]
    assert ops.sentiment_totals(ops.mention_tallies(arts, lex), min_support=9).count() == 0
    tallies = Counter((r.p, r.n) for r in ops.mention_tallies(arts, lex).collect())
    assert sum(p * k for (p, _), k in tallies.items()) == 6
    assert sum(n * k for (_, n), k in tallies.items()) == 1 and tallies[(0, 0)] == 1


def test_ranking_breaks_ties_on_keys_with_nulls_first(spark):
    totals = spark.createDataFrame(
        [("b", "2018-01", "x", -7, 9), (None, "2018-01", "x", 7, 9), ("a", None, "x", 3, 5),
         ("a", "2018-02", "x", 7, 9)],
        "source_name string, year_month string, entity string, overall_sentiment long, "
        "overall_support long")
    ranked = with_position(totals, ops.sentiment_rank_order(), name="rank").orderBy("rank")
    assert [(r.source_name, r.rank) for r in ranked.collect()] == \
        [(None, 1), ("a", 2), ("b", 3), ("a", 4)]


def test_word_counts_laws(spark):
    arts = spark.createDataFrame(
        [(1, "A ", "x", "Dog dog DOG cat"), (2, "A", "x", "dog"), (3, None, "x", "cat!"),
         (4, "A ", "x", None), (5, "A ", "x", "")],
        "article_id long, source_name string, date_published string, article_body string")
    by_source = {(r.source_name, r.word): r.n for r in ops.word_count_by_source(arts).collect()}
    assert by_source == {("A ", "dog"): 3, ("A ", "cat"): 1, ("A", "dog"): 1, (None, "cat"): 1}
    plain = {r.word: r.n for r in ops.word_count(arts).collect()}
    assert plain == {"dog": 4, "cat": 2}
    months = ops.articles_per_month(arts).collect()
    assert [(r.year_month, r.n) for r in months] == [(None, 5)]


def test_approximate_word_statistics_on_small_sources(spark):
    arts = spark.createDataFrame(
        [(i, "S", None, " ".join(f"w{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(i)))
         for i in range(1, 60)],
        "article_id long, source_name string, date_published string, article_body string")
    distinct = ops.approx_distinct_words_by_source(arts).first()
    assert distinct.distinct_words == 59
    top = ops.approx_top_words_by_source(arts).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 21))
    assert top[0].word == "waa" and top[0].est_n == 59
    assert all(a.est_n >= b.est_n for a, b in zip(top, top[1:]))
