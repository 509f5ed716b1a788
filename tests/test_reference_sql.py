"""Each job against its reference SQL in DuckDB, on a scale folder and the odd copy."""

from __future__ import annotations

import pytest

from rentwatch.plans import card_jobs as cj
from rentwatch.plans import page_jobs as pj
from rentwatch.plans import rent_jobs as rents
from rentwatch.plans import report_jobs as rj
from rentwatch.plans import state_jobs as sj
from tests.conftest import assert_same, bag, duck_rows, folder

PAIRS = [
    (cj.clean_card_text, cj.CLEAN_CARD_TEXT_SQL),
    (cj.repair_card_text, cj.REPAIR_CARD_TEXT_SQL),
    (cj.card_prices, cj.CARD_PRICES_SQL),
    (cj.card_prices_corrected, cj.CARD_PRICES_CORRECTED_SQL),
    (cj.card_price_text, cj.CARD_PRICE_TEXT_SQL),
    (cj.card_cities, cj.CARD_CITIES_SQL),
    (cj.card_areas, cj.CARD_AREAS_SQL),
    (cj.card_qualified_addresses, cj.CARD_QUALIFIED_ADDRESSES_SQL),
    (cj.card_keys, cj.CARD_KEYS_SQL),
    (cj.card_links, cj.CARD_LINKS_SQL),
    (cj.card_synthesized_links, cj.CARD_SYNTHESIZED_LINKS_SQL),
    (pj.preview_listings, pj.PREVIEW_LISTINGS_SQL),
    (sj.inserted_listings, sj.INSERTED_LISTINGS_SQL),
    (rj.new_by_broker, rj.NEW_BY_BROKER_SQL),
    (cj.card_price_shown, cj.CARD_PRICE_SHOWN_SQL),
    (cj.run_local_times, cj.RUN_LOCAL_TIMES_SQL),
    (cj.card_display, cj.CARD_DISPLAY_SQL),
    (cj.cards_with_required_fields, cj.CARDS_WITH_REQUIRED_FIELDS_SQL),
    (cj.cards_not_rented, cj.CARDS_NOT_RENTED_SQL),
    (cj.cards_without_navigation, cj.CARDS_WITHOUT_NAVIGATION_SQL),
    (cj.cards_within_budget, cj.CARDS_WITHIN_BUDGET_SQL),
    (cj.first_card_per_address, cj.FIRST_CARD_PER_ADDRESS_SQL),
    (cj.cards_up_to_cutoff, cj.CARDS_UP_TO_CUTOFF_SQL),
    (cj.cards_with_broker, cj.CARDS_WITH_BROKER_SQL),
    (cj.listing_lifetimes, cj.LISTING_LIFETIMES_SQL),
    (cj.price_changes, cj.PRICE_CHANGES_SQL),
    (cj.duplicates_across_brokers, cj.DUPLICATES_ACROSS_BROKERS_SQL),
    (sj.stale_split, sj.STALE_SPLIT_SQL),
    (sj.stored_key_winners, sj.STORED_KEY_WINNERS_SQL),
    (sj.upgraded_listings, sj.UPGRADED_LISTINGS_SQL),
    (sj.broker_state, sj.BROKER_STATE_SQL),
    (sj.state_without_address, sj.STATE_WITHOUT_ADDRESS_SQL),
    (sj.integrity_violations, sj.INTEGRITY_VIOLATIONS_SQL),
    (sj.classified_sightings, sj.CLASSIFIED_SIGHTINGS_SQL),
    (sj.refreshed_state, sj.REFRESHED_STATE_SQL),
    (sj.merged_state, sj.MERGED_STATE_SQL),
    (sj.registered_brokers, sj.REGISTERED_BROKERS_SQL),
    (rj.digest_totals, rj.DIGEST_TOTALS_SQL),
    (rj.run_summary, rj.RUN_SUMMARY_SQL),
    (pj.site_dispatch, pj.SITE_DISPATCH_SQL),
    (pj.page_frontier, pj.PAGE_FRONTIER_SQL),
    (pj.page_scan, pj.PAGE_SCAN_SQL),
    (pj.captures_ingest, pj.CAPTURES_INGEST_SQL),
    (pj.capture_latency, pj.CAPTURE_LATENCY_SQL),
    (pj.run_manifest, pj.RUN_MANIFEST_SQL),
    (pj.source_health, pj.SOURCE_HEALTH_SQL),
    (pj.source_outages, pj.SOURCE_OUTAGES_SQL),
    (rents.fair_rent, rents.FAIR_RENT_SQL),
    (rents.budget_mistakes, rents.BUDGET_MISTAKES_SQL),
]


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, data_root, sub, job, sql):
    base = folder(data_root, sub)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_rent_index_matches_reference_sql(spark, data_root, sub):
    def rounded(rows):  # logarithms differ in the last digits
        return bag([round(v, 6) if isinstance(v, float) else v for v in r] for r in rows)

    base = folder(data_root, sub)
    assert rounded(rents.rent_index(spark, base).collect()) == rounded(duck_rows(base, rents.RENT_INDEX_SQL))
