"""Entry points that run each report with default parameters on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from staffspan.reports import (
    careers,
    daily,
    estimates,
    headcount,
    organisation,
    quality,
    reconciliation,
    retention,
    service,
    staffing,
    workforce,
)
from staffspan.sources.inputs import (
    load_changes,
    load_extract,
    load_position_list,
    load_tracker,
    load_transactions,
)
from staffspan.sources.workspace import make_temp_path


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, undated, conflicting and future-dated rows, and validate the extract date.

    Returns a single row to review before publishing. ``passed`` is false if rows from several
    extracts are mixed, since they have no common as-of date.
    """
    return quality.extract_audit(load_transactions(spark, data_dir))


def superseded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions superseded by a later one with the same effective date.

    One row per superseded transaction, with its replacement and the fields that differ. A ``clash``
    has the same sequence number as its replacement, so entry order alone broke the tie.
    """
    return quality.superseded_transactions(load_transactions(spark, data_dir))


def late_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise data entry lag by transaction type.

    One row per entry year and reason, with the median, 90th percentile and maximum lag in days.
    Use it to decide how long to wait before treating a headcount as final.
    """
    return quality.late_entry_report(load_transactions(spark, data_dir))


def misspelt_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code values that fail to match the rules because of case or whitespace.

    One row per column and raw value, with the canonical code. Affected transactions are silently
    excluded from a headcount or category.
    """
    return quality.misspelt_codes(load_extract(spark, data_dir))


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, deletes and updates that merging the change log would apply.

    One row per transaction with a net change, with the changed fields. Use it to review a suspect
    log before the stored extract is modified.
    """
    return quality.net_changes(
        load_extract(spark, data_dir), load_changes(spark, data_dir)
    )


def validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table: each record's last transaction per day, valid until the next.

    One row per record and date. Point-in-time queries become range lookups on this table.
    """
    return careers.validity_intervals(load_transactions(spark, data_dir))


def leave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List periods of paid and unpaid leave, and how they ended.

    One row per continuous period of one leave type that began by the extract date. People on leave
    keep their positions, so these are the absences that need cover.
    """
    return careers.leave_spells(load_transactions(spark, data_dir))


def term_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conversions from term to permanent employment.

    One row per conversion, with the length of the preceding term service, its extensions and any
    sunset notice. Each is a salary commitment that continues after the program ends.
    """
    return careers.term_conversions(load_transactions(spark, data_dir))


def upcoming_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List arrivals and departures scheduled by future-dated rows.

    One row per future transaction whose record is serving before or after it. This lets managers
    act before a term ends.
    """
    return careers.upcoming_changes(load_transactions(spark, data_dir))


def open_ended_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serving term records with no end date entered.

    One row per record. With no end scheduled, each counts in every future headcount.
    """
    return careers.open_ended_terms(load_transactions(spark, data_dir))


def double_substantive_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a person holds several substantive jobs.

    One row per person and period, with the maximum number of concurrent jobs. An overlap usually
    means that an old job was never closed, and the person is double-counted.
    """
    return careers.double_substantive_spells(load_transactions(spark, data_dir))


def acting_home_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the employee's substantive position for each temporary appointment.

    One row per acting, assignment or secondment transaction. ``movement`` shows who moves into the
    program from other units and who moves out.
    """
    return careers.acting_home_positions(load_transactions(spark, data_dir))


def transaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each transaction's sunset flag and appointment codes.

    One row per transaction, including undated and superseded ones. The daily categories are derived
    from these values, so use this report to debug an unexpected category.
    """
    return daily.transaction_flags(load_transactions(spark, data_dir))


def person_day_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per record and day, whether the person holds a substantive job or a secondment.

    The indicators are computed across all of a person's records. They distinguish program staff on
    acting appointments from staff whose substantive job is elsewhere.
    """
    return daily.person_day_indicators(load_transactions(spark, data_dir))


def daily_category_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily headcount, distinguishing permanent staff who are in temporary jobs.

    One row per day and category, with counts of all records and of persons active in the program.
    Use it to report the roles that people are working in on each day.
    """
    return daily.daily_category_counts(
        load_transactions(spark, data_dir), "category_current_status"
    )


def daily_category_program_substantive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily headcount of the program's substantive staff by tenure.

    One row per day and category. Use it to count the staff that the program must place and fund,
    even while they are assigned elsewhere.
    """
    return daily.daily_category_counts(
        load_transactions(spark, data_dir), "category_program_substantive"
    )


def daily_category_substantive_old(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily headcount, counting the program's permanent staff as permanent while acting.

    One row per day and category. This legacy rule was replaced by the current status category, and
    is kept so that older reports can be reproduced.
    """
    return daily.daily_category_counts(
        load_transactions(spark, data_dir), "category_substantive_old"
    )


def daily_category_non_substantive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily headcount of term staff, and of permanent staff based outside the program.

    One row per day and category. These are the people who have no permanent job in the program.
    """
    return daily.daily_category_counts(
        load_transactions(spark, data_dir), "category_non_substantive"
    )


def daily_category_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily headcount by the deprecated row-level category.

    One row per day and category. The daily table still has this column, so reports that read it can
    be validated.
    """
    return daily.daily_category_counts(
        load_transactions(spark, data_dir), "category_row"
    )


def current_active_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staff active in the program on the extract date.

    One row per record, with its position, region and current status. People on leave are excluded.
    """
    return daily.current_active_roster(load_transactions(spark, data_dir))


def category_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily table into spells of unchanged category and pay status.

    One row per record and spell. It shows how long each status lasted, and can be expanded back to
    daily rows.
    """
    return daily.category_spells(load_transactions(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly transitions between categories, and into and out of the program.

    One row per year and pair of states on January 1 of consecutive years, with its share of the
    records in the source state.
    """
    return daily.category_transitions(load_transactions(spark, data_dir))


def latest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's latest program transaction and its category.

    One row per record whose effective row is in the program, regardless of pay status. Unlike the
    published table, it includes staff in untracked positions.
    """
    return workforce.latest_categories(load_transactions(spark, data_dir))


def quarter_end_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the latest categories as of every past quarter end.

    One row per quarter and category. Each extract overwrites the published table, so this report
    reconstructs its history.
    """
    return workforce.quarter_end_categories(load_transactions(spark, data_dir))


def category_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile categories between the daily and latest-transactions tables.

    One row per latest program row, with both labels. The two tables have different rules, so their
    dashboards can give different counts for the same day.
    """
    return workforce.category_reconciliation(load_transactions(spark, data_dir))


def term_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current term employees with their first term date, last end date and first notice.

    One row per person serving in a substantive term job. These dates bound the calculation of
    continuous service.
    """
    return service.term_bounds(load_transactions(spark, data_dir))


def continuous_term_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start date of each term employee's latest continuous service.

    One row per person. A break of more than 60 days resets the start date. Accumulated months and
    the watchlist are both calculated from this date.
    """
    return service.continuous_term_start(load_transactions(spark, data_dir))


def term_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term employee's term length and accumulated months.

    One row per person. Months accumulate until the cutoff or an earlier sunset notice, and are
    negative if service began after that.
    """
    return service.term_months(load_transactions(spark, data_dir))


def service_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every break in term service, with its cause and length.

    One row per break, in order. Use it as supporting evidence when an employee disputes their start
    date.
    """
    return service.service_breaks(load_transactions(spark, data_dir))


def term_gap_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute service start dates under alternative gap thresholds.

    One row per person and allowed gap of 0, 30, 60, 90 or 180 days, with the days of service
    gained. It shows the impact of a policy change.
    """
    return service.term_gap_scenarios(load_transactions(spark, data_dir))


def term_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag term employees at or near 36 months of continuous service.

    One row per person, with the date they reach the threshold and whether a sunset notice or the
    term's end comes first, so that a decision can be made in time.
    """
    return service.term_watchlist(load_transactions(spark, data_dir))


def month_end_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end headcount by region and tenure, with subtotals.

    One row per month and group at each ``grain``. Someone with two jobs counts as two records but
    one person, so person counts are not additive across groups.
    """
    return headcount.month_end_headcount(load_transactions(spark, data_dir))


def fiscal_year_person_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-time-equivalent years per fiscal year and region.

    Paid days are weighted by weekly hours, and fiscal years start on April 1. Budgets are set in
    this unit, and future years show existing commitments.
    """
    return headcount.fiscal_year_person_years(load_transactions(spark, data_dir))


def monthly_joiners_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's headcount change into joiners and leavers.

    One row per month, counting persons. A move between jobs with no gap counts as neither. A stable
    headcount can hide high turnover.
    """
    return headcount.monthly_joiners_leavers(load_transactions(spark, data_dir))


def headcount_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-end headcount as known at the time with its restated value.

    One row per past month, with the persons that were missed or wrongly counted at the time. It
    measures the impact of late-arriving data on a report.
    """
    return headcount.headcount_restatement(load_transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention after 3 to 36 months for each quarterly cohort of joiners.

    One row per cohort and fully elapsed retention period, so that recent cohorts can be compared
    fairly with earlier ones.
    """
    return retention.cohort_retention(load_transactions(spark, data_dir))


def program_stay_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for length of stay in the program, by tenure.

    One row per tenure and duration with at least one exit. Ongoing stays are right-censored;
    excluding them would bias durations downward.
    """
    return retention.program_stay_survival(load_transactions(spark, data_dir))


def tenure_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the tenure mix over the next three years, assuming no new hires.

    One row per month ahead and state, using the past year's monthly transition rates. The decline
    in program staff indicates how much hiring is needed.
    """
    return retention.tenure_mix_projection(load_transactions(spark, data_dir))


def position_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tracker position as planned or created, and staffed or vacant.

    One row per tracker row, with its incumbent counts. People on leave still count as incumbents.
    """
    return staffing.position_staffing(
        load_tracker(spark, data_dir), load_transactions(spark, data_dir)
    )


def staffing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned, vacant and staffed positions by branch and region.

    One row per group at each ``grain``, with the fill rate of created positions. It shows
    bottlenecks in the staffing plan.
    """
    return staffing.staffing_funnel(
        load_tracker(spark, data_dir), load_transactions(spark, data_dir)
    )


def vacancy_by_city_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by vacancy count within each occupational group.

    One row per group and city. Use it to decide where to recruit.
    """
    return staffing.vacancy_by_city_and_class(
        load_position_list(spark, data_dir),
        load_tracker(spark, data_dir),
        load_transactions(spark, data_dir),
    )


def position_occupancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each position's vacant, single-incumbent and double-banked periods.

    One row per continuous period with the same incumbent count. A double-banked position has
    several incumbents on one budget line.
    """
    return staffing.position_occupancy_spells(load_transactions(spark, data_dir))


def daily_vacancy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each branch's created and vacant positions per day.

    One row per day and branch, with a four-week moving average. Positions count from approval.
    """
    return staffing.daily_vacancy_trend(
        load_tracker(spark, data_dir), load_transactions(spark, data_dir)
    )


def time_to_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each approved position's time to fill, or its days open if still unfilled.

    One row per created tracker row that was approved by the extract date. ``filled_on`` is null
    until the position is filled.
    """
    return staffing.time_to_staff(
        load_tracker(spark, data_dir), load_transactions(spark, data_dir)
    )


def vacancy_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each created position is scheduled to become vacant or be filled.

    One row per created tracker row. Staffing takes months, so it should begin before a position is
    vacant.
    """
    return staffing.vacancy_outlook(
        load_tracker(spark, data_dir), load_transactions(spark, data_dir)
    )


def top_turnover_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently filled positions in each branch.

    Frequent arrivals suggest a job that is hard to keep filled, or a position number shared by many
    people.
    """
    return staffing.top_turnover_positions(
        load_tracker(spark, data_dir), load_transactions(spark, data_dir)
    )


def untracked_program_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find program staff whose position is missing or mistyped in the tracker.

    One row per record, with the likely matching tracker row. The latest-transactions table
    silently drops these people.
    """
    return reconciliation.untracked_program_staff(
        load_transactions(spark, data_dir), load_tracker(spark, data_dir)
    )


def position_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile position numbers across the tracker, the position list and the extract.

    One row per position number, with its row count in each source. Missing numbers leave gaps in
    the published tables, and duplicates cause join fan-out.
    """
    return reconciliation.position_source_reconciliation(
        load_tracker(spark, data_dir),
        load_position_list(spark, data_dir),
        load_extract(spark, data_dir),
    )


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each position's reporting line to its root, and detect cycles.

    One row per position code, with its depth. A position in or below a cycle has no root, and is
    excluded from every roll-up.
    """
    return organisation.reporting_chains(load_position_list(spark, data_dir))


def manager_staffing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up position and staff counts under every supervisor.

    One row per position outside any cycle, with totals for the position itself and all of its
    descendants.
    """
    return organisation.manager_staffing_rollup(
        load_position_list(spark, data_dir), load_transactions(spark, data_dir)
    )


def backfill_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace chains of people who backfill each other's positions.

    One row per acting or assigned record, with the appointment at the root of its chain. When the
    root appointment ends, everyone else in the chain is displaced.
    """
    return organisation.backfill_chains(load_transactions(spark, data_dir))


def mobility_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal labour markets: connected components of positions linked by staff moves.

    One row per position, with its cluster and that cluster's size. A vacancy is most easily filled
    from within its own cluster.
    """
    return organisation.mobility_clusters(load_transactions(spark, data_dir))


def approx_interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of transaction validity interval lengths.

    One row per employment class and percentile. The interval length determines how many rows a
    transaction expands to in the daily table.
    """
    return estimates.interval_quantiles(load_transactions(spark, data_dir))


def approx_busy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder persons and pool positions by key frequency.

    One row per value that appears in at least 1% of rows. Such a key represents many people or
    jobs, and distorts counts of either.
    """
    return estimates.find_frequent_keys(load_extract(spark, data_dir))


def category_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of current records, stratified by category.

    Samples 5% of each category, and at least five records, for checking against personnel files.
    ``weight`` extrapolates findings to the whole category.
    """
    return estimates.category_audit_sample(load_transactions(spark, data_dir))
