"""Manually curated news cards. A missing card does not imply that there was no attack."""

import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from skyledger.errors import InvalidInputError
from skyledger.functions.expressions import (
    Sql,
    all_matches,
    between,
    holds,
    literal,
    named_columns,
)
from skyledger.functions.text import is_blank, matches, pipe_entries
from skyledger.functions.times import parse_time, utc_day
from skyledger.operators.columns import union_all, with_columns, with_cached_expressions
from skyledger.operators.ranking import top_per_group
from skyledger.operators.skew import find_duplicate_key_rows
from skyledger.sources.schemas import check_columns

FEED_DAYS = 30
CARDS_PER_OBLAST = 4
FEATURED_CARDS = 3
MAX_IMAGES = 3
DEFAULT_CAPTION = "Photo from the cited source"

_IS_VERIFIED: Sql = holds("lower(string(is_verified)) = 'true'")
_NEWEST_FIRST: Sql = "day DESC, card_no"


def find_feed_violations(cards: DataFrame, official_hosts: Sequence[str]) -> DataFrame:
    """Validate cards against the publication rules and return one row per violation."""
    check_columns(cards.columns, "event_cards")
    if not official_hosts:
        raise InvalidInputError("Name at least one official host")
    official_url_regex = (
        rf"^https://(?:{'|'.join(map(re.escape, official_hosts))})(?:[/?#]|\z)"
    )
    is_unofficial_url = (
        f"contains(image, ':') AND NOT {matches('image', official_url_regex)}"
    )
    rules = {
        "not_verified": f"NOT {_IS_VERIFIED}",
        "unofficial_source": f"NOT {holds(matches('source_url', official_url_regex))}",
        "missing_text": " OR ".join(map(is_blank, ("title", "summary", "damage"))),
        "caption_count": f"size(images) != size({pipe_entries('image_alts')})",
        "too_many_images": f"size(images) > {MAX_IMAGES}",
        "unofficial_image": f"exists(images, image -> {is_unofficial_url})",
    }
    violations = with_columns(cards, images=pipe_entries("image_urls")).selectExpr(
        "card_no", "event_id", f"explode({all_matches(rules)}) AS rule"
    )
    duplicates = find_duplicate_key_rows(
        cards.select("card_no", "event_id"), ["event_id"]
    )
    return violations.unionByName(
        duplicates.selectExpr("card_no", "event_id", "'repeated_id' AS rule")
    )


def filter_recent_cards(
    cards: DataFrame, snapshot_day: date, oblast: str | None = None
) -> DataFrame:
    """Return verified cards from the 30 days ending on `snapshot_day`, with `day` and `images`."""
    check_columns(cards.columns, "event_cards")
    if oblast is not None:
        cards = cards.filter(f"oblast = {literal(oblast)}")
    verified = with_cached_expressions(
        cards.filter(_IS_VERIFIED), day=utc_day(parse_time("`date`"))
    )
    recent = verified.filter(
        between("day", snapshot_day - timedelta(FEED_DAYS - 1), snapshot_day)
    )
    return with_columns(recent, images=pipe_entries("image_urls"))


def build_oblast_feeds(recent_cards: DataFrame) -> DataFrame:
    """Return the latest cards per oblast, each with up to three captioned photos."""
    default_captions = f"array_repeat({literal(DEFAULT_CAPTION)}, {MAX_IMAGES})"
    image_count = f"least(size(images), {MAX_IMAGES})"
    return _select_visible_cards(recent_cards).selectExpr(
        "oblast",
        "position",
        "card_no",
        "event_id",
        "day",
        "title",
        "source_url",
        f"slice(images, 1, {image_count}) AS images",
        f"slice(concat({pipe_entries('image_alts')}, {default_captions}), 1, {image_count}) AS captions",
    )


def featured_cards(recent_cards: DataFrame) -> DataFrame:
    """Return the latest cards with photos for the front page, at most one per oblast."""
    latest = top_per_group(
        recent_cards.filter("image_urls != ''"), ["oblast"], _NEWEST_FIRST, 1
    )
    featured = latest.orderBy(["day", "card_no"], ascending=[False, True]).limit(
        FEATURED_CARDS
    )
    return featured.selectExpr(
        f"row_number() OVER (ORDER BY {_NEWEST_FIRST}) AS position",
        "card_no",
        "oblast",
        "day",
        "title",
        "get(images, 0) AS image",
    )


def compute_feed_metrics(recent_cards: DataFrame) -> DataFrame:
    """Count cards, distinct sources, total photos and photos on visible cards per oblast."""
    per_source = (
        recent_cards.filter("oblast IS NOT NULL")
        .groupBy("oblast", "source_name")
        .agg(*named_columns(cards="count(*)", photos="sum(size(images))"))
    )
    visible = _select_visible_cards(recent_cards).selectExpr(
        "oblast", "size(images) AS visible_photos"
    )
    agg_exprs = named_columns(
        cards="sum(cards)",
        sources="count(source_name)",
        photos="sum(photos)",
        visible_photos="sum(visible_photos)",
    )
    return union_all([per_source, visible]).groupBy("oblast").agg(*agg_exprs)


def _select_visible_cards(recent_cards: DataFrame) -> DataFrame:
    oblast_cards = recent_cards.filter("oblast IS NOT NULL")
    return top_per_group(oblast_cards, ["oblast"], _NEWEST_FIRST, CARDS_PER_OBLAST)
