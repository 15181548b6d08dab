"""Every job by name, each a function of (spark, source_dir), with its reference SQL.

Used by the command-line runner and by tests; REFERENCE_SQL holds DuckDB SQL
over the same tables (as views under their names) for the jobs whose result
SQL can state exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gavel.plans import analytics_jobs as ana
from gavel.plans import audit_jobs as aud
from gavel.plans import change_jobs as chg
from gavel.plans import forecast_jobs as fc
from gavel.plans import incremental_jobs as inc
from gavel.plans import report_jobs as rep
from gavel.plans import source_jobs as srcj
from gavel.plans import stream_jobs as stm

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # column rules
    "account_display_name": rep.account_display_name,
    "clean_notes": rep.clean_notes,
    "parse_uk_date": rep.parse_uk_dates,
    "format_statement_date": rep.format_statement_dates,
    "format_payment_date": rep.format_payment_dates,
    "lookback_cutoff": rep.lookback_cutoffs,
    "net_statement_total": rep.net_statement_totals,
    "format_money": rep.format_money_texts,
    "parse_money": rep.parse_money_texts,
    "sale_type_prefix": rep.sale_type_prefixes,
    # filters
    "positive_statements": rep.positive_statements,
    "held_or_exempt_sales": rep.held_or_exempt_sales,
    "trailing_window": rep.trailing_window,
    # joins
    "join_sales": rep.join_sales,
    "join_clients": rep.join_clients,
    "join_payments": rep.join_payments,
    "join_lines_statements": rep.join_lines_statements,
    "join_sold_lots": rep.join_sold_lots,
    "join_vat_rates": rep.join_vat_rates,
    "join_lot_totals": rep.join_lot_totals,
    # sums
    "payments_by_method": rep.payments_by_method,
    "bank_paid_only": rep.bank_paid,
    "lot_goods_totals": rep.lot_goods_totals,
    "hammer_vat_liability": rep.hammer_vat_liability,
    "commission_vat_split": rep.commission_vat_split,
    # the report
    "paid_statements": rep.paid_statements,
    "report_projection": rep.report_projection,
    "report_order": rep.report_order,
    "parameterised_query": rep.run_report_sql,
    # incremental runs
    "snapshot_diff": inc.snapshot_diff,
    "split_by_sale_type": inc.split_by_sale_type,
    "sale_runs": inc.sale_runs,
    "sale_subtotals": inc.sale_subtotals,
    "type_first_seen_order": inc.type_first_seen_order,
    "subtotal_layout": inc.subtotal_layout,
    "master_layout": inc.master_layout,
    "incremental_run": inc.incremental_run,
    "dispatch_manifest": inc.incremental_run,
    "type_csv_export": inc.type_csv_export,
    "master_csv_export": inc.master_csv_export,
    "snapshot_csv_write": inc.snapshot_csv_write,
    "snapshot_csv_read": inc.snapshot_csv_read,
    "snapshot_advance": inc.snapshot_advance,
    "incremental_retry": inc.incremental_retry,
    "daily_backfill": inc.daily_backfill,
    "new_row_reasons": inc.new_row_reasons_job,
    # accounts analytics
    "sale_settlement_summary": ana.sale_settlement_summary,
    "sell_through_by_type": ana.sell_through_by_type,
    "duplicate_payments": ana.duplicate_payments,
    "unknown_vendor_statements": ana.unknown_vendor_statements,
    "statement_date_quality": ana.statement_date_quality,
    "payment_method_spellings": ana.payment_method_spellings,
    "top_vendors_bank_transfer": ana.top_vendors_bank_transfer,
    "top_lots_by_hammer": ana.top_lots_by_hammer,
    "payment_lag_by_sale_type": ana.payment_lag_by_sale_type,
    "monthly_method_totals": ana.monthly_method_totals,
    "sale_number_collisions": ana.sale_number_collisions,
    "unknown_vat_rate_lots": ana.unknown_vat_rate_lots,
    "vendor_name_variants": ana.vendor_name_variants,
    "approx_vendors_per_type": ana.approx_vendors_per_type,
    "approx_hammer_quantiles": ana.approx_hammer_quantiles,
    "approx_payment_median": ana.approx_payment_median,
    "audit_sample": ana.audit_sample,
    "vendor_payment_ledger": ana.vendor_payment_ledger,
    "outstanding_ageing": ana.outstanding_ageing,
    "unpaid_statements": ana.unpaid_statements,
    "overpaid_statements": ana.overpaid_statements,
    "payment_reconciliation": ana.payment_reconciliation,
    "stored_vs_net_total": ana.stored_vs_net_total,
    "vat_by_month": ana.vat_by_month,
    "commission_by_sale_type": ana.commission_by_sale_type,
    "payment_delay_model": ana.payment_delay_model,
    "payout_forecast": fc.payout_forecast,
    "sale_payment_progress": ana.sale_payment_progress,
    "vendor_statement_history": ana.vendor_statement_history,
    # checks of past reports
    "payment_report_audit": aud.payment_report_audit,
    "reversed_payments": aud.reversed_payments,
    "report_restatement": aud.report_restatement,
    "lot_credit_audit": aud.lot_credit_audit,
    "month_end_liability": aud.month_end_liability,
    # change feed
    "statements_upsert": chg.statements_upsert,
    "statement_state_as_of": chg.statement_state_as_of,
    "balance_replay": chg.balance_replay,
    "change_stream_upsert": chg.change_stream_upsert,
    # payment streams
    "payment_stream_bank_totals": stm.payment_stream_bank_totals,
    "payment_stream_dedupe": stm.payment_stream_dedupe,
    "late_payment_entries": stm.late_payment_entries,
    "daily_payment_intake": stm.daily_payment_intake,
    "streaming_paid_statements": stm.streaming_paid_statements,
    "overpayment_alerts": stm.overpayment_alerts,
    # landing and extracts
    "source_landing": srcj.source_landing,
    "masked_extract": srcj.masked_extract,
}


REFERENCE_SQL: dict[str, str] = {
    **rep.REFERENCE_SQL,
    **inc.REFERENCE_SQL,
    **ana.REFERENCE_SQL,
    **aud.REFERENCE_SQL,
    **chg.REFERENCE_SQL,
    **stm.REFERENCE_SQL,
    **srcj.REFERENCE_SQL,
}
