"""Default channel, country and overstock rules of the sales report.

Each rule set is ordered data; the first match wins and anything else is 'Other'. Text matches
are exact and case-sensitive unless a rule says it folds case. Callers may pass their own sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions import contains, first_match, is_in, starts_with

# Referrer groups of the two own webshops.
WEBSHOPS = ("Webshop Country1", "Webshop Country2")

# Marketplace referrer groups that count as sales.
MARKETPLACES = (
    "Amazon",
    "Amazon DE",
    "Amazon ES",
    "Amazon IT",
    "Amazon FR",
    "Amazon NL",
    "Amazon SE",
    "Amazon PL",
    "Pan-EU",
    "Marketplace Partner",
)

# Referrer groups kept by the sales report and the launch-date search: webshops, then marketplaces.
SALES_CHANNELS = WEBSHOPS + MARKETPLACES

# Amazon FBA account names and the detailed-country platform each maps to.
FBA_ACCOUNTS = (
    ("Amazon FBA Italy", "Amazon IT", "IT"),
    ("Amazon FBA Spain", "Amazon ES", "ES"),
    ("Amazon FBA France", "Amazon FR", "FR"),
    ("Amazon FBA Netherlands", "Amazon NL", "NL"),
    ("Amazon FBA Sweden", "Amazon SW", "SW"),
    ("Amazon FBA Poland", "Amazon PO", "PO"),
)
GERMAN_ACCOUNTS = ("Amazon FBA Germany", "Amazon Germany")

# Ad platforms kept by the marketing branch and their main platform.
AD_PLATFORMS = (("AMAZON", "Marketplace"), ("FACEBOOK", "D2C"), ("GOOGLE", "D2C"), ("MICROSOFT", "D2C"))
# Campaign-name words (lower case) that mark non-product campaigns.
EXCLUDED_CAMPAIGN_WORDS = ("test", "brand", "video")

# Plan channels kept by the targets branch.
TARGET_CHANNELS = ("Amazon DE", "Amazon ES", "Webshop Country1", "Webshop Country2", "Marketplace Partner")
TARGET_PLAN_VERSION = "2024-05-17"

# Overstocked (brand, ASIN) pairs.
OVERSTOCK_PAIRS = (
    ("Brand A", ("B0XYZ12345", "SKU1234567", "B01ABC9999", "SKU9876543")),
    ("Brand B", ("B0QRS67890", "B07XYZ8888", "B08ABC7777", "B077DEF6666")),
)


@dataclass(frozen=True)
class ChannelRules:
    sales_channels: tuple[str, ...] = SALES_CHANNELS
    ad_platforms: tuple[tuple[str, str], ...] = AD_PLATFORMS
    excluded_campaign_words: tuple[str, ...] = EXCLUDED_CAMPAIGN_WORDS
    target_channels: tuple[str, ...] = TARGET_CHANNELS
    target_plan_version: str = TARGET_PLAN_VERSION
    overstock_pairs: tuple[tuple[str, tuple[str, ...]], ...] = OVERSTOCK_PAIRS


def sales_main_platform(group: Column) -> Column:
    return first_match(
        [
            (is_in(group, WEBSHOPS), "D2C"),
            (is_in(group, MARKETPLACES), "Marketplace"),
            (is_in(group, ("B2B",)), "B2B-Retail"),
            (contains(group, "china", fold_case=True), "China"),
        ],
        "Other",
    )


def sales_platform_detailed(group: Column) -> Column:
    return first_match(
        [
            (is_in(group, WEBSHOPS), group),
            (is_in(group, ("Amazon DE", "Amazon")), "Amazon DE"),
            (starts_with(group, "Amazon"), "Amazon Pan-EU"),
            (is_in(group, ("Marketplace Partner", "B2B")), group),
            (contains(group, "China"), "China"),
        ],
        "Other",
    )


def sales_platform_detailed_country(group: Column, name: Column) -> Column:
    return first_match(
        [(is_in(group, WEBSHOPS), group), (is_in(name, GERMAN_ACCOUNTS), "Amazon DE")]
        + [(is_in(name, (account,)), platform) for account, platform, _ in FBA_ACCOUNTS]
        + [
            (is_in(name, ("Marketplace Partner",)), name),
            (is_in(group, ("B2B",)), "B2B"),
            (contains(group, "China"), "China"),
        ],
        "Other",
    )


def country_code(group: Column, name: Column) -> Column:
    return first_match(
        [
            (is_in(group, WEBSHOPS + ("Shopify",)), "DE"),
            (is_in(name, GERMAN_ACCOUNTS + ("Amazon",)), "DE"),
        ]
        + [(is_in(name, (account,)), code) for account, _, code in FBA_ACCOUNTS]
        + [
            (is_in(name, ("Marketplace Partner",)), "DE"),
            (is_in(group, ("B2B",)), "DE"),
            (contains(group, "China"), "CH"),
        ],
        "Other",
    )


def target_main_platform(channel: Column) -> Column:
    return first_match(
        [
            (is_in(channel, WEBSHOPS), "D2C"),
            (
                is_in(channel, ("Amazon DE", "Amazon ES", "Amazon FR", "Amazon IT", "Marketplace Partner", "Pan-EU")),
                "Marketplace",
            ),
            (is_in(channel, ("B2B",)), "B2B-Retail"),
            (is_in(channel, ("TMALL",)), "China"),
        ],
        "Other",
    )


def target_platform_detailed(channel: Column) -> Column:
    return first_match(
        [
            (is_in(channel, WEBSHOPS), channel),
            (is_in(channel, ("Amazon DE", "Amazon")), "Amazon DE"),
            (starts_with(channel, "Amazon"), "Amazon Pan-EU"),
            (is_in(channel, ("Marketplace Partner", "B2B")), channel),
            (is_in(channel, ("TMALL",)), "China"),
        ],
        "Other",
    )


def target_platform_detailed_country(channel: Column) -> Column:
    return first_match(
        [
            (is_in(channel, WEBSHOPS + ("Amazon DE", "Amazon IT", "Marketplace Partner", "B2B")), channel),
            (is_in(channel, ("Amazon SP",)), "Amazon ES"),
            (is_in(channel, ("TMALL",)), "China"),
        ],
        "Other",
    )


def ad_main_platform(platform: Column, rules: ChannelRules = ChannelRules()) -> Column:
    return first_match([(is_in(platform, (p,)), main) for p, main in rules.ad_platforms], "Other")


def overstocked(brand: Column, asin: Column, rules: ChannelRules = ChannelRules()) -> Column:
    """1 when (brand, ASIN) is on the overstock list, else 0 (NULLs are not on it)."""
    hit = F.lit(False)
    for b, asins in rules.overstock_pairs:
        hit = hit | (F.coalesce(brand == F.lit(b), F.lit(False)) & is_in(asin, asins))
    return F.when(hit, 1).otherwise(0)
