"""Registry of all warehouse jobs, keyed by table name."""

from tradequay.plans import nightly
from tradequay.plans.audits import keys
from tradequay.plans.audits import money as money_audits
from tradequay.plans.catalog import categories, listings, products, search
from tradequay.plans.clickstream import identity, usage
from tradequay.plans.jobs import Job
from tradequay.plans.lookups import logistics, settings
from tradequay.plans.marts import full_width, stuck
from tradequay.plans.members import locations, referrals
from tradequay.plans.models import delivery, line_risk, scan_stages
from tradequay.plans.orders import exchanges, history, operations, site
from tradequay.plans.parcels import facts as parcels
from tradequay.plans.payments import order_states
from tradequay.plans.reports import (
    backlog,
    campaigns,
    cohorts,
    fulfilment,
    money,
    sales,
)
from tradequay.plans.runs import resolve_job_dependencies
from tradequay.plans.tracking import profiles, scans, study

# Jobs with no downstream dependents. All other jobs are discovered through dependency resolution.
_TARGET_JOBS = [
    *nightly.NIGHTLY_TABLES,
    settings.DICTIONARY,
    *settings.CONFIG_DIMENSIONS,
    logistics.ROUTE_TARIFFS,
    categories.CATEGORY_CLOSURE,
    products.PRODUCTS,
    products.SKUS,
    products.PALLET_LINKS,
    products.TAG_SETS,
    listings.LISTINGS,
    search.PRODUCT_POOL,
    search.SEARCH_DOCUMENTS,
    search.SEARCH_INDEX,
    locations.MEMBER_IP_RANGES,
    locations.TOP_SIGNUP_COUNTRIES,
    referrals.REFERRAL_TREES,
    site.LINE_DELTAS,
    operations.INITIAL_LIFECYCLE,
    operations.UNLISTED_MILESTONES,
    history.STATUS_HISTORY,
    order_states.STATES_AT_PAYMENT,
    exchanges.EXCHANGE_CHAINS,
    parcels.PARCEL_ORDER_TIMES,
    full_width.WIDE_RECONCILED_LINES,
    stuck.WORKLIST,
    stuck.STUCK_SCANS,
    stuck.STUCK_LINES,
    scans.REDACTED_TEXTS,
    study.STUDY_VALIDATION,
    profiles.INPUT_PROFILE,
    profiles.FEED_DAY_PROFILE,
    profiles.STATUS_DISTRIBUTION,
    profiles.WAYBILL_SIZES,
    profiles.FREQUENT_TEXTS,
    usage.SESSIONS,
    usage.PURCHASE_FUNNEL,
    usage.ACTIVE_DEVICES,
    identity.IDENTITIES,
    sales.GMV_BY_COUNTRY_MONTH,
    sales.GMV_BY_CATEGORY,
    sales.ACCOUNT_MANAGER_GMV,
    sales.BEST_SELLERS,
    campaigns.CAMPAIGN_ATTRIBUTION,
    money.CASH_SUMMARY,
    money.MEMBER_VALUES,
    fulfilment.LEAD_TIMES,
    backlog.BACKLOG,
    cohorts.COHORT_RETENTION,
    keys.JOIN_KEY_AUDIT,
    keys.WAYBILL_CONFLICTS,
    money_audits.FEE_AUDIT,
    money_audits.PAYMENT_RECONCILIATION,
    delivery.DELIVERY_TIMES,
    line_risk.LINE_RISKS,
    scan_stages.SCAN_STAGES,
]

JOBS: dict[str, Job] = {job.name: job for job in resolve_job_dependencies(_TARGET_JOBS)}
