"""Runnable change jobs: apply one form's posts as a batch, write the changed
tables to new folders and return the per-request outcomes.

``out_dir`` names where the changed tables go; by default a fresh folder in
the shared checkpoint location is used, so a job never overwrites its input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators import changes, posting_order
from salesframe.session import reliable_checkpoint
from salesframe.sources.sink import fresh_output_dir, write_tables
from salesframe.sources.tables import Tables


def apply_change(spark: SparkSession, data_dir: str,
                 change: Callable[[Tables], changes.Change], out_dir: str | None = None,
                 name: str = "change") -> DataFrame:
    """Run one change, persist its outcomes and write every changed table."""
    result = change(Tables(spark, data_dir))
    outcomes = reliable_checkpoint(result.outcomes)
    write_tables(spark, result.tables, out_dir or fresh_output_dir(spark, name))
    return outcomes


def _job(change: Callable[[Tables], changes.Change], name: str):
    def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        return apply_change(spark, data_dir, change, out_dir, name)
    run.__name__ = name
    run.__doc__ = change.__doc__
    return run


resolve_locations = _job(changes.resolve_locations, "resolve_locations")
insert_customers = _job(changes.insert_customers, "insert_customers")
update_customer_profiles = _job(posting_order.edit_profiles, "update_customer_profiles")
erase_customers = _job(changes.erase_customers, "erase_customers")
insert_products = _job(changes.insert_products, "insert_products")
update_products = _job(changes.update_products, "update_products")
delete_products = _job(changes.delete_products, "delete_products")
insert_offices = _job(changes.insert_offices, "insert_offices")
update_offices = _job(changes.update_offices, "update_offices")
delete_offices = _job(changes.delete_offices, "delete_offices")
hire_reps = _job(changes.hire_reps, "hire_reps")
update_employee_emails = _job(changes.update_employee_emails, "update_employee_emails")
offboard_reps = _job(changes.offboard_reps, "offboard_reps")
append_employee_reports = _job(changes.append_employee_reports, "append_employee_reports")
place_orders = _job(changes.place_orders, "place_orders")
update_order_status = _job(changes.update_order_status, "update_order_status")
update_order_comments = _job(changes.update_order_comments, "update_order_comments")
cancel_orders = _job(changes.cancel_orders, "cancel_orders")
update_line_quantities = _job(changes.update_line_quantities, "update_line_quantities")
delete_order_lines = _job(changes.delete_order_lines, "delete_order_lines")
purge_cancelled_orders = _job(changes.purge_cancelled_orders, "purge_cancelled_orders")
insert_payments = _job(changes.insert_payments, "insert_payments")
update_payments = _job(posting_order.edit_payments, "update_payments")
rekey_payments = _job(lambda t: posting_order.edit_payments(t, amounts=False), "rekey_payments")
delete_payments = _job(changes.delete_payments, "delete_payments")
cascade_delete = _job(changes.cascade_delete, "cascade_delete")


def allocate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.allocate_ids(Tables(spark, data_dir))
