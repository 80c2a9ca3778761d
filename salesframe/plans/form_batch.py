"""A day's raw back-office form posts applied as one guarded batch.

Forms are applied group by group, each on the tables left by the previous
group: catalog and offices first, then staff, customers, payments and orders,
checkouts last. Each group's changed tables are stored, which cuts the
lineage so the plan does not grow with the number of groups, and the final
tables are written to new folders. The result is one outcome row per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators import changes, posting_order
from salesframe.session import stored
from salesframe.sources.sink import fresh_output_dir, write_tables
from salesframe.sources.tables import Tables

# (form, change) in the order the groups are applied.
STEPS = [
    ("product_create", changes.insert_products),
    ("product_edit", changes.update_products),
    ("product_delete", changes.delete_products),
    ("office_add", changes.insert_offices),
    ("office_edit", changes.update_offices),
    ("office_delete", changes.delete_offices),
    ("employee_hire", changes.hire_reps),
    ("employee_email", changes.update_employee_emails),
    ("report_note", changes.append_employee_reports),
    ("rep_offboard", changes.offboard_reps),
    ("customer_signup", changes.insert_customers),
    ("customer_profile", posting_order.edit_profiles),
    ("payment_create", changes.insert_payments),
    ("payment_edit", posting_order.edit_payments),
    ("payment_delete", changes.delete_payments),
    ("order_status", changes.update_order_status),
    ("order_comment", changes.update_order_comments),
    ("order_cancel", changes.cancel_orders),
    ("line_quantity", changes.update_line_quantities),
    ("line_delete", changes.delete_order_lines),
    ("order_purge", changes.purge_cancelled_orders),
    ("customer_erase", changes.erase_customers),
    ("cart_checkout", changes.place_orders),
]


def apply_posts(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    outcomes = []
    changed: dict[str, DataFrame] = {}
    for form, change in STEPS:
        result = change(t)
        outcomes.append(stored(
            result.outcomes.select("post_id", F.lit(form).alias("form"), "applied")))
        fresh = {name: stored(df) for name, df in result.tables.items()}
        changed.update(fresh)
        t = t.replace(**fresh)
    out = outcomes[0]
    for o in outcomes[1:]:
        out = out.unionByName(o)
    return out, changed


def apply_form_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Apply every form post of the batch; write the changed tables; return
    (post_id, form, applied) per post."""
    outcomes, changed = apply_posts(Tables(spark, data_dir))
    write_tables(spark, changed, out_dir or fresh_output_dir(spark, "form_batch"))
    return outcomes
