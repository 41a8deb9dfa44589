"""Jobs and their reference SQL, for the comparison tests."""

from panelprep.plans import activity as A
from panelprep.plans import coverage_reports as C
from panelprep.plans import ingest as I
from panelprep.plans import location_reports as L
from panelprep.plans import order_reports as B
from panelprep.plans import outcomes as O
from panelprep.plans import panel_quality as Q
from panelprep.plans import panel_reports as P
from panelprep.plans import report_history as H
from panelprep.plans import sales_networks as N
from panelprep.plans import sales_reports as S
from panelprep.streaming import sessions as U

# (job, reference SQL, whether the job promises a row order)
JOBS_WITH_SQL = [
    (P.panel_listing, P.PANEL_LISTING_SQL, True),
    (P.fatality_rate, P.FATALITY_RATE_SQL, True),
    (P.infection_rate, P.INFECTION_RATE_SQL, True),
    (P.region_peak_summary, P.REGION_PEAK_SUMMARY_SQL, True),
    (P.entity_peak_infection, P.ENTITY_PEAK_INFECTION_SQL, True),
    (P.region_peak_deaths, P.REGION_PEAK_DEATHS_SQL, True),
    (P.entity_peak_deaths, P.ENTITY_PEAK_DEATHS_SQL, True),
    (P.global_totals, P.GLOBAL_TOTALS_SQL, False),
    (P.daily_totals, P.DAILY_TOTALS_SQL, True),
    (P.location_pattern_totals, P.LOCATION_PATTERN_TOTALS_SQL, False),
    (P.continent_daily_totals, P.CONTINENT_DAILY_TOTALS_SQL, False),
    (P.continent_latest_totals, P.CONTINENT_LATEST_TOTALS_SQL, False),
    (P.cases_rollup, P.CASES_ROLLUP_SQL, False),
    (P.continent_year_pivot, P.CONTINENT_YEAR_PIVOT_SQL, False),
    (P.top_locations_by_deaths, P.TOP_LOCATIONS_BY_DEATHS_SQL, False),
    (P.peak_case_day, P.PEAK_CASE_DAY_SQL, False),
    (P.first_death_lag, P.FIRST_DEATH_LAG_SQL, False),
    (P.population_changes, P.POPULATION_CHANGES_SQL, False),
    (C.running_coverage, C.RUNNING_COVERAGE_SQL, False),
    (C.joined_running_total, C.JOINED_RUNNING_TOTAL_SQL, True),
    (C.staged_coverage, C.STAGED_COVERAGE_SQL, False),
    (C.coverage_view, C.COVERAGE_VIEW_SQL, False),
    (C.coverage_milestones, C.COVERAGE_MILESTONES_SQL, False),
    (C.latest_coverage_rank, C.LATEST_COVERAGE_RANK_SQL, False),
    (C.cases_without_vaccinations, C.CASES_WITHOUT_VACCINATIONS_SQL, False),
    (C.vaccinations_without_cases, C.VACCINATIONS_WITHOUT_CASES_SQL, False),
    (C.vaccination_listing, C.VACCINATION_LISTING_SQL, True),
    (C.vaccination_total_mismatch, C.VACCINATION_TOTAL_MISMATCH_SQL, False),
    (Q.rolling_average_cases, Q.ROLLING_AVERAGE_CASES_SQL, False),
    (Q.weekly_case_summary, Q.WEEKLY_CASE_SUMMARY_SQL, False),
    (Q.case_growth_rate, Q.CASE_GROWTH_RATE_SQL, False),
    (Q.panel_date_gaps, Q.PANEL_DATE_GAPS_SQL, False),
    (Q.cumulative_mismatch, Q.CUMULATIVE_MISMATCH_SQL, False),
    (Q.negative_corrections, Q.NEGATIVE_CORRECTIONS_SQL, False),
    (Q.report_revision_counts, Q.REPORT_REVISION_COUNTS_SQL, False),
    (Q.late_report_summary, Q.LATE_REPORT_SUMMARY_SQL, False),
    (Q.reporting_delay_trend, Q.REPORTING_DELAY_TREND_SQL, False),
    (S.standardize_sale_date, S.STANDARDIZE_SALE_DATE_SQL, False),
    (S.address_fill_candidates, S.ADDRESS_FILL_CANDIDATES_SQL, False),
    (S.fill_property_address, S.FILL_PROPERTY_ADDRESS_SQL, False),
    (S.split_property_address, S.SPLIT_PROPERTY_ADDRESS_SQL, False),
    (S.split_owner_address, S.SPLIT_OWNER_ADDRESS_SQL, False),
    (S.sold_as_vacant_counts, S.SOLD_AS_VACANT_COUNTS_SQL, True),
    (S.recode_sold_as_vacant, S.RECODE_SOLD_AS_VACANT_SQL, False),
    (S.find_duplicate_sales, S.FIND_DUPLICATE_SALES_SQL, True),
    (S.remove_duplicate_sales, S.REMOVE_DUPLICATE_SALES_SQL, False),
    (S.sales_by_parcel, S.SALES_BY_PARCEL_SQL, True),
    (S.clean_sales_records, S.CLEAN_SALES_RECORDS_SQL, False),
    (S.clean_sales_records_deduped, S.CLEAN_SALES_RECORDS_DEDUPED_SQL, False),
    (S.normalized_duplicate_sales, S.NORMALIZED_DUPLICATE_SALES_SQL, False),
    (S.shared_legal_references, S.SHARED_LEGAL_REFERENCES_SQL, False),
    (S.repeat_sale_pairs, S.REPEAT_SALE_PAIRS_SQL, False),
    (S.latest_sale_per_parcel, S.LATEST_SALE_PER_PARCEL_SQL, False),
    (S.city_year_price_summary, S.CITY_YEAR_PRICE_SUMMARY_SQL, False),
    (S.vacant_share_by_city, S.VACANT_SHARE_BY_CITY_SQL, False),
    (S.owner_state_counts, S.OWNER_STATE_COUNTS_SQL, False),
    (S.assessment_ratio_by_land_use, S.ASSESSMENT_RATIO_BY_LAND_USE_SQL, False),
    (S.parcel_sale_histogram, S.PARCEL_SALE_HISTOGRAM_SQL, False),
    (I.case_report_quarantine, I.CASE_REPORT_QUARANTINE_SQL, False),
    (I.ingest_case_reports, I.INGEST_CASE_REPORTS_SQL, False),
    (I.vaccination_report_quarantine, I.VACCINATION_REPORT_QUARANTINE_SQL, False),
    (I.ingest_vaccination_reports, I.INGEST_VACCINATION_REPORTS_SQL, False),
    (I.ingest_property_sales, I.INGEST_PROPERTY_SALES_SQL, False),
    (P.deaths_per_million_by_continent, P.DEATHS_PER_MILLION_BY_CONTINENT_SQL, False),
    (C.vaccination_pace, C.VACCINATION_PACE_SQL, False),
    (S.sale_price_trend_by_city, S.SALE_PRICE_TREND_BY_CITY_SQL, False),
    (S.owner_holdings, S.OWNER_HOLDINGS_SQL, False),
    (S.absentee_owner_share, S.ABSENTEE_OWNER_SHARE_SQL, False),
    (N.duplicate_sale_clusters, N.DUPLICATE_SALE_CLUSTERS_SQL, False),
    (N.ownership_groups, N.OWNERSHIP_GROUPS_SQL, False),
    (O.deaths_by_vaccinated_share, O.DEATHS_BY_VACCINATED_SHARE_SQL, False),
    (H.panel_as_reported, H.PANEL_AS_REPORTED_SQL, False),
    (H.monthly_cases_as_known, H.MONTHLY_CASES_AS_KNOWN_SQL, False),
    (A.signup_to_purchase_paths, A.SIGNUP_TO_PURCHASE_PATHS_SQL, False),
    (B.parts_bought_together, B.PARTS_BOUGHT_TOGETHER_SQL, False),
    (L.gap_free_daily_panel, L.GAP_FREE_DAILY_PANEL_SQL, False),
    (L.publish_location_dashboard, L.LOCATION_DASHBOARD_SQL, False),
    (S.property_register, S.PROPERTY_REGISTER_SQL, False),
    (I.profile_raw_tables, I.PROFILE_RAW_TABLES_SQL, False),
    (U.user_sessions, A.USER_SESSIONS_SQL, False),
]
