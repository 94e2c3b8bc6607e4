"""Stories against all pairs of articles compared in turn."""

import datetime as dt
import random
import unicodedata

from tests.conftest import data_dir
from tidewire.operators.stories import story_groups
from tidewire.plans import reports, serving

START = dt.datetime(2026, 3, 1, 22)
TWO_DAYS = dt.timedelta(hours=48)


def words_of(title):
    marked = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in (title or "").lower())
    return set(marked.split())


def stories_by_pairs(articles):
    """Smallest article id reachable through links, for every article."""
    words = {a: words_of(title) for a, title, _, _ in articles}
    story = {a: a for a, *_ in articles}
    links = [
        (a, b) for a, _, ta, _ in articles for b, _, tb, _ in articles
        if a < b and ta and tb and abs(ta - tb) <= TWO_DAYS and words[a] and words[b]
        and 2 * len(words[a] & words[b]) >= len(words[a] | words[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(story[a], story[b])
            changed |= story[a] != story[b]
            story[a] = story[b] = least
    return story


def with_sizes(articles, story):
    members = {}
    for a, _, _, source in articles:
        members.setdefault(story[a], []).append(source)
    return {(a, s, len(members[s]), len({x for x in members[s] if x is not None})) for a, s in story.items()}


def test_stories_equal_all_pairs(spark):
    """Made-up titles from few words, many of them alike, and some exactly two days apart."""
    draw = random.Random(7)
    titles = [" ".join(draw.choices(["storm", "coast", "hits", "the", "éclair", "of", *(f"w{i}" for i in range(25))], k=draw.randrange(1, 7))) for _ in range(60)]
    articles = [("x0", None, START, "s"), ("x1", "", START, "s"), ("x2", "?!", START, None), ("x3", "Storm hits the coast", None, "s"),
                ("y1", "Storm hits the coast", START, "a"), ("y2", "Coast: storm HITS", START + TWO_DAYS, None), ("y3", "coast storm hits", START + 2 * TWO_DAYS, "b")]
    for i in range(250):
        title = draw.choice(titles)
        articles.append((f"a{i:03}", draw.choice([title, title.upper() + "!", f"{title} again"]), START + dt.timedelta(hours=draw.choice([0, 24, 48, draw.randrange(900)])), draw.choice("abc")))
    found = story_groups(spark.createDataFrame(articles, "article_id string, title string, published timestamp, source string")).collect()
    assert {tuple(r) for r in found} == with_sizes(articles, stories_by_pairs(articles)) and len(found) == len(articles)


def test_stories_of_the_stored_articles(spark):
    root = data_dir("sf0.01")
    articles = [(r.article_id, r.title, r.published, r.source) for r in serving.silver_news(spark, root).collect()]
    assert {tuple(r) for r in reports.story_groups(spark, root).collect()} == with_sizes(articles, stories_by_pairs(articles))


def test_no_articles(spark):
    assert story_groups(spark.createDataFrame([], "article_id string, title string, published timestamp, source string")).count() == 0
