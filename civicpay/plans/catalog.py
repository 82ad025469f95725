"""Every report and check as a job over a data folder: ``job(spark, folder) -> DataFrame``.

The folder holds the staged tables as ``<folder>/<table>.parquet``.  Jobs that
write tables put them under the session's shared work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpay.plans import checks, feed_reports, identities, models, payments, refresh, reports, roster_loads
from civicpay.session import fresh_dir, stable_dir
from civicpay.sources import landing, staged, tables


def _roster(spark: SparkSession, folder: str) -> DataFrame:
    return tables.roster(spark, folder)


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.documents(spark, folder)


def _loads(spark: SparkSession, folder: str) -> DataFrame:
    return tables.roster_loads(spark, folder)


# The eight reports.

def top_reimbursements(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_reimbursements(_docs(spark, folder))


def employment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employment_mix(_roster(spark, folder))


def avg_salary_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_salary_by_department(_roster(spark, folder))


def avg_hourly_rate_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_hourly_rate_by_department(_roster(spark, folder))


def employee_reimbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster line with every reimbursement of the same name and department.

    A missing name or department matches a missing one, so lines without either multiply.  The
    join is stored once, in one place per input folder, for later reports to read.
    """
    return staged.materialize(reports.employee_reimbursements(_roster(spark, folder), _docs(spark, folder)),
                              stable_dir(spark, "employee_reimbursements", folder))


def vouchers_per_person(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vouchers_per_person_from(_roster(spark, folder), _docs(spark, folder))


def monthly_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_reasons_from(_roster(spark, folder), _docs(spark, folder))


def monthly_voucher_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_voucher_series_of(monthly_reasons(spark, folder))


# Views of the employment and pay reports.

def employment_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employment_crosstab(_roster(spark, folder))


def employment_shares_long(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employment_shares_long(_roster(spark, folder))


def employment_stack_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employment_stack_offsets(_roster(spark, folder))


def top_salary_departments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_salary_departments(_roster(spark, folder))


def top_hourly_departments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_hourly_departments(_roster(spark, folder))


def max_department_salary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.max_department_salary(_roster(spark, folder))


def max_department_hourly_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.max_department_hourly_rate(_roster(spark, folder))


def monthly_reasons_2022_2023(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_reasons_between(monthly_reasons(spark, folder), "2022-01", "2023-12")


def monthly_reasons_by_load_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_reasons_by_load_date(_roster(spark, folder), _docs(spark, folder))


def monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_change_from(_roster(spark, folder), _docs(spark, folder))


# Payments over all documents.

def reimbursement_totals_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return payments.reimbursement_totals_by_department(_docs(spark, folder))


def monthly_reimbursement_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return payments.monthly_reimbursement_amounts(_docs(spark, folder))


def department_monthly_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return payments.department_monthly_reasons(_docs(spark, folder))


def department_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return payments.department_monthly_trend(_docs(spark, folder))


def reason_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return payments.reason_taxonomy(_docs(spark, folder))


def top_payees(spark: SparkSession, folder: str) -> DataFrame:
    return payments.top_payees(_docs(spark, folder))


def top_payments_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return payments.top_payments_per_department(_docs(spark, folder))


def payment_span_by_payee(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_span_by_payee(_docs(spark, folder))


def running_amount_by_payee(spark: SparkSession, folder: str) -> DataFrame:
    return payments.running_amount_by_payee(_docs(spark, folder))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return payments.amount_outliers(_docs(spark, folder))


def suspected_double_payments(spark: SparkSession, folder: str) -> DataFrame:
    return payments.suspected_double_payments(_docs(spark, folder), days=30)


def voucher_line_profile(spark: SparkSession, folder: str) -> DataFrame:
    return payments.voucher_line_profile(_docs(spark, folder))


def approx_vouchers_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return payments.approx_vouchers_per_department(_docs(spark, folder))


def heavy_hitter_payees(spark: SparkSession, folder: str) -> DataFrame:
    return payments.heavy_hitter_payees(_docs(spark, folder))


def late_reimbursements(spark: SparkSession, folder: str) -> DataFrame:
    return payments.late_reimbursements(_docs(spark, folder), days=90)


def capped_reimbursements(spark: SparkSession, folder: str) -> DataFrame:
    return payments.capped_reimbursements(_docs(spark, folder), n=20000)


# Department profiles and payments against the roster.

def department_headcount(spark: SparkSession, folder: str) -> DataFrame:
    return reports.department_headcount(_roster(spark, folder))


def salary_histogram_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.salary_histogram_by_department(_roster(spark, folder))


def salary_quantiles_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.salary_quantiles_by_department(_roster(spark, folder))


def reimbursement_per_head(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reimbursement_per_head(_roster(spark, folder), _docs(spark, folder))


def person_reimbursement_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.person_reimbursement_totals(_roster(spark, folder), _docs(spark, folder))


def reimbursement_to_salary_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reimbursement_to_salary_ratio(_roster(spark, folder), _docs(spark, folder))


def pay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Both departmental means, also exported as one CSV file under the work folder."""
    summary = reports.pay_summary(_roster(spark, folder))
    staged.export_csv(summary, stable_dir(spark, "pay_summary", folder))
    return summary


# Data checks.

def unmatched_reimbursements(spark: SparkSession, folder: str) -> DataFrame:
    return checks.unmatched_reimbursements(_roster(spark, folder), _docs(spark, folder))


def join_fanout_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return checks.join_fanout_by_key(_roster(spark, folder), _docs(spark, folder))


def ambiguous_roster_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.ambiguous_roster_keys(_roster(spark, folder))


def payee_name_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    return checks.payee_name_near_misses(_roster(spark, folder), _docs(spark, folder))


def department_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return checks.department_mismatches(_roster(spark, folder), _docs(spark, folder))


def department_fill_from_roster(spark: SparkSession, folder: str) -> DataFrame:
    return checks.department_fill_from_roster(_roster(spark, folder), _docs(spark, folder))


def reload_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return checks.reload_duplicates(_docs(spark, folder))


def deduplicated_reimbursements(spark: SparkSession, folder: str) -> DataFrame:
    return checks.deduplicated_reimbursements(_docs(spark, folder))


def duplicate_roster_lines(spark: SparkSession, folder: str) -> DataFrame:
    return checks.duplicate_roster_lines(_roster(spark, folder))


def amount_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return checks.amount_anomalies(_docs(spark, folder))


def employment_type_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return checks.employment_type_anomalies(_roster(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return checks.column_null_profile({tables.ROSTER: _roster(spark, folder),
                                       tables.DOCUMENTS: _docs(spark, folder)})


# Loads.

def load_reimbursements(spark: SparkSession, folder: str) -> DataFrame:
    """All staged documents; their number and the first five are logged."""
    return staged.reported_load(staged.load_documents(spark, tables.table_path(folder, tables.DOCUMENTS)), ["_row_id"])


def load_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The whole staged roster; its number of lines and five of them are logged."""
    return staged.reported_load(staged.load_roster(spark, tables.table_path(folder, tables.ROSTER)))


def roster_preview(spark: SparkSession, folder: str) -> DataFrame:
    return staged.preview_table(load_roster(spark, folder))


# Landing and staging the feeds.  Written tables go under the work folder,
# one stable location per input folder, replaced on each run.

def land_reimbursement_feed(spark: SparkSession, folder: str) -> DataFrame:
    return landing.land_reimbursement_feed(tables.pages(spark, folder),
                                           stable_dir(spark, "landed_reimbursements", folder))


def stage_reimbursements_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    return staged.stage_overwrite(spark, tables.pages(spark, folder),
                                  stable_dir(spark, "staged_reimbursements", folder))


def validate_reimbursement_records(spark: SparkSession, folder: str) -> DataFrame:
    return landing.validate_reimbursement_records(tables.pages(spark, folder),
                                                  stable_dir(spark, "quarantine", folder))


def failed_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing.failed_fetches(tables.pages(spark, folder), tables.roster_files(spark, folder))


def land_roster_feed(spark: SparkSession, folder: str) -> DataFrame:
    return landing.land_roster_feed(tables.roster_files(spark, folder),
                                    stable_dir(spark, "landed_roster", folder))


def stage_roster(spark: SparkSession, folder: str) -> DataFrame:
    return landing.stage_roster(tables.roster_files(spark, folder),
                                stable_dir(spark, "staged_roster", folder))


# Payee identities.

def payee_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected name spellings; each round of the component search is checkpointed."""
    return identities.payee_identity_clusters(_docs(spark, folder))


def payee_identity_review(spark: SparkSession, folder: str) -> DataFrame:
    return identities.payee_identity_review(_docs(spark, folder))


def match_payees_to_employees(spark: SparkSession, folder: str) -> DataFrame:
    return identities.match_payees_to_employees(_roster(spark, folder), _docs(spark, folder))


# The roster over time.

def roster_history(spark: SparkSession, folder: str) -> DataFrame:
    return roster_loads.roster_history(_loads(spark, folder))


def roster_changes_between_loads(spark: SparkSession, folder: str) -> DataFrame:
    return roster_loads.roster_changes_between_loads(_loads(spark, folder))


def payments_outside_employment(spark: SparkSession, folder: str) -> DataFrame:
    return roster_loads.payments_outside_employment(_docs(spark, folder), _loads(spark, folder))


def workforce_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return roster_loads.workforce_turnover(_loads(spark, folder))


def reimbursements_by_job_title(spark: SparkSession, folder: str) -> DataFrame:
    return roster_loads.reimbursements_by_job_title(deduplicated_reimbursements(spark, folder), _loads(spark, folder))


def department_monthly_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Pay and reimbursements per month; what departments spent is stored first because it is read twice."""
    spending = staged.materialize(roster_loads.department_spending(deduplicated_reimbursements(spark, folder)),
                                  fresh_dir(spark, "department_spending"))
    return roster_loads.department_monthly_cost(_loads(spark, folder), spending)


# The whole reporting job.

def workforce_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the eight reports under the work folder; one count per report.

    A run that was stopped goes on where it was; after a finished one a new run starts.
    """
    run = staged.current_run(spark, stable_dir(spark, "workforce_refresh", folder))
    counts = refresh.workforce_refresh(spark, _roster(spark, folder), _docs(spark, folder), run)
    staged.finish_run(spark, run)
    return counts


def feeds_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """From the raw responses of both feeds to the eight reports; one count per written table."""
    run = staged.current_run(spark, stable_dir(spark, "feeds_to_reports", folder))
    counts = feed_reports.feeds_to_reports(spark, tables.pages(spark, folder), tables.roster_files(spark, folder), run)
    staged.finish_run(spark, run)
    return counts


# Learned estimates.

def employment_type_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return models.employment_type_imputation(_roster(spark, folder))


def imputed_employment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return models.imputed_employment_mix(_roster(spark, folder))


def reimbursement_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts from the monthly report, which is stored first because the fit reads it twice."""
    monthly = staged.materialize(monthly_reasons(spark, folder), fresh_dir(spark, "monthly_reasons"))
    return models.reimbursement_volume_forecast(monthly)
