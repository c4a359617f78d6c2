"""When each instalment of a loan was settled.

Repayments settle the oldest instalments first.  A day's running total counts only as far
as it lasts: a payment that bounces later takes back what it had settled.  So the totals
are lowered to the least total of that day and all later ones.  How many instalments such a
total covers follows by division, and each day settles those that the day before did not
cover.  No instalment is compared with a payment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.shape import conform
from ledgerlens.operators.arrears import received, scheduled
from ledgerlens.sources.bank import Bank

#: Instalments covered by a lasting total.  Where the instalment is negative, the last ones are covered first.
COVERED = """CASE
  WHEN emi > 0 THEN CASE WHEN lasting < emi THEN 0 ELSE least(lasting div emi, term_months) END
  WHEN lasting >= 0 THEN term_months
  WHEN emi = 0 THEN 0
  ELSE greatest(0, term_months + 1 - ((lasting div emi) + CASE WHEN lasting % emi = 0 THEN 0 ELSE 1 END)) END"""


def loan_instalment_settlement(bank: Bank, repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """Every instalment of every loan with a complete schedule: due date, day settled and days late.

    Instalments that no repayment up to ``as_of`` settled for good have neither.
    """
    loans = scheduled(bank).select("loan_id", "start_date", "term_months", "emi")
    days = Window.partitionBy("loan_id").orderBy("paid_on")
    lasting = (received(repayments, as_of, F.col("paid_on"))
               .withColumn("total", F.sum("paid").over(days))
               .withColumn("lasting", F.min("total").over(days.rowsBetween(0, Window.unboundedFollowing))))
    covered = loans.join(lasting, "loan_id").select(*loans.columns, "paid_on", F.expr(COVERED).cast("int").alias("covered"))
    # What no day settles comes last, without a date.
    rest = loans.withColumn("paid_on", F.lit(None).cast("date")).withColumn("covered", F.col("term_months"))
    in_order = Window.partitionBy("loan_id").orderBy(F.col("paid_on").asc_nulls_last())
    settled = (covered.unionByName(rest)
               .withColumn("before", F.coalesce(F.lag("covered").over(in_order), F.lit(0)))
               .where("covered > before")
               .withColumn("number", F.explode(F.sequence(F.col("before") + 1, F.col("covered"))))
               .withColumn("instalment_no", F.when(F.col("emi") < 0, F.col("term_months") + 1 - F.col("number")).otherwise(F.col("number")))
               .withColumn("due_date", F.add_months("start_date", F.col("instalment_no"))))
    out = settled.select("loan_id", "instalment_no", "due_date", F.col("emi").alias("amount"), F.col("paid_on").alias("settled_on"),
                         F.datediff("paid_on", "due_date").alias("days_late"))
    return conform(out, "loan_id bigint, instalment_no int, due_date date, amount decimal(38,2), settled_on date, days_late int")
