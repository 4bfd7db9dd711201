"""Word lists and log parsing on hand-made text with Unicode and malformed lines."""

from __future__ import annotations
from kiln.operators import words as wd


def texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "text string")


def test_word_list_splits_on_unicode_space(spark):
    df = texts(spark, ["Ёлка шалаш  a\tb", "  ", None, "x y"])
    assert [r.word for r in wd.word_list(df).collect()] == ["Ёлка", "шалаш", "a", "b", "x", "y"]
    lowered = [r.word for r in wd.word_list(df, lower=True).collect()]
    assert lowered[0] == "ёлка"


def test_word_statistics(spark):
    words = spark.createDataFrame([(w,) for w in ["ёж", "12", "abc", "ab1", "é", "шалаш", "шалаш", "abc"]],
                                  "word string")
    s = wd.length_stats(words).first()
    assert (s.entries, s.min_length, s.max_length) == (8, 1, 5)
    c = wd.charset_counts(words).first()
    assert (c.digit_only, c.letter_only) == (1, 6)
    pal = {r.word: r.occurrences for r in wd.palindromes(words).collect()}
    assert pal == {"шалаш": 2, "é": 1}
    assert wd.count_containing(words).first().entries == 1
    ranks = {r.length: r.popularity_rank for r in wd.length_histogram(words).collect()}
    assert ranks[3] == 1 and ranks[2] == 2
    ext = {(r.kind, r.word) for r in wd.extreme_words(words, 2).collect()}
    assert ext == {("longest", "шалаш"), ("longest", "ab1"), ("shortest", "é"), ("shortest", "12")}
    aff = {(r.side, r.affix): r.entries for r in wd.top_affixes(words, 3, 10).collect()}
    assert aff[("prefix", "ёж")] == 1 and aff[("suffix", "лаш")] == 2


def test_text_times_read_as_utc_in_any_session_zone(spark, sf001):
    from kiln.plans import logs, sessions
    from oracle import assert_matches
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_matches(sessions.session_durations(spark, sf001), sf001, sessions.SESSION_DURATIONS_SQL)
        assert_matches(logs.sensor_hot_readings(spark, sf001), sf001, logs.SENSOR_HOT_READINGS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_session_days_are_utc_days_in_any_session_zone(spark, sf001):
    from kiln.plans import sessions
    from oracle import assert_matches
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_matches(sessions.session_daily_event_counts(spark, sf001), sf001,
                       sessions.SESSION_DAILY_EVENT_COUNTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
