"""Keyword splitting, keyword windows, daily top words and the approximate
distinct count, against plain-Python versions of the same rules."""

import re
import unicodedata
from collections import Counter, defaultdict

from tillstream import jobs

from .support import duck

HAN = re.compile(r"[㐀-䶿一-鿿豈-﫿]")


def brute_split(text, words):
    """Greedy longest match written directly from the rule, one character at a time."""
    s = unicodedata.normalize("NFKC", text).lower()
    out, i = [], 0
    while i < len(s):
        ch = s[i]
        if ch.isascii() and ch.isalnum():
            j = i
            while j < len(s) and s[j].isascii() and s[j].isalnum():
                j += 1
            out.append(s[i:j])
            i = j
        elif HAN.match(ch):
            j = i
            while j < len(s) and HAN.match(s[j]):
                j += 1
            run = s[i:j]
            k = 0
            while k < len(run):
                best = max((w for w in words if run.startswith(w, k)), key=len, default=run[k])
                out.append(best)
                k += len(best)
            i = j
        else:
            i += 1
    return out


def _day(ts):
    return (ts + 28_800_000) // 86_400_000


def test_top_search_keywords_daily(spark, sf001):
    tokens = jobs.keyword_tokens(spark, sf001).collect()
    per_day = defaultdict(Counter)
    for t in tokens:
        per_day[_day(t.ts)][t.word] += 1
    want = []
    for day, counts in per_day.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want += [(day, r + 1, w, c) for r, (w, c) in enumerate(ranked)]
    got = [(r.day.toordinal() - 719163, r.rank, r.keyword, r.keyword_count)
           for r in jobs.top_search_keywords_daily(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_search_keyword_window_counts(spark, sf001):
    tokens = jobs.keyword_tokens(spark, sf001).collect()
    want = Counter(((t.ts - t.ts % 10_000), t.word) for t in tokens)
    got = {(int(r.stt.timestamp() * 1000), r.keyword): r.keyword_count
           for r in jobs.search_keyword_window(spark, sf001).collect()}
    assert got == dict(want)
    assert sum(got.values()) == len(tokens)


def test_daily_active_devices_within_bound(spark, sf001):
    from tillstream.plans import logs_sql
    exact = duck(sf001).sql(
        f"SELECT DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS day, ch, "
        f"count(DISTINCT mid) AS n FROM ({logs_sql.PAGE_LOG_SQL}) p GROUP BY 1, 2").fetchall()
    est = {(r.day, r.ch): r.devices for r in jobs.daily_active_devices_approx(spark, sf001).collect()}
    assert set(est) == {(d, c) for d, c, _ in exact}
    for d, c, n in exact:
        assert abs(est[(d, c)] - n) <= 0.02 * n
