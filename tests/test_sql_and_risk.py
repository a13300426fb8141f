"""SQL forms of the routines agree with the DataFrame forms; the risk model beats chance."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from circulo.operators import reports, risk
from circulo.plans import jobs
from circulo.plans.sql import register_library
from tests.builders import catalogue_df, loan, loans_df, members_df
from tests.builders import item as item_row
from tests.builders import member as member_row


def test_sql_functions_and_views(spark, small_dir):
    db = register_library(spark, small_dir)
    n = spark.sql("SELECT total_loans(DATE'2024-02-24') AS n, total_loans(NULL) AS z").first()
    assert n.n == reports.total_loans(db.loans, "2024-02-24").first().no_of_loans and n.z == 0
    sql_titles = spark.sql("SELECT * FROM title_search('the')")
    assert sorted(sql_titles.collect()) == sorted(reports.title_search(db.catalogue, "the").collect())
    assert sorted(spark.sql("SELECT * FROM title_search('[a-c]r')").collect()) == \
        sorted(reports.title_search(db.catalogue, "[a-c]r").collect())
    due = spark.sql("SELECT * FROM loans_due(DATE'2025-01-01')")
    assert sorted(due.collect()) == sorted(reports.loans_due(db.loans, db.catalogue, dt.date(2025, 1, 1)).collect())
    assert spark.table("loan_history").count() == jobs.loan_history(spark, small_dir).count()
    assert spark.table("items_overdue").count() == jobs.items_overdue(spark, small_dir).count()


def test_late_return_model_beats_chance_on_held_out_loans(spark, mid_dir, scratch):
    from circulo.sources.tables import read_table
    loans = read_table(spark, mid_dir, "loans")
    mem, cat = read_table(spark, mid_dir, "members"), read_table(spark, mid_dir, "catalogue")
    history = risk._history(loans)
    train, test = history.randomSplit([0.8, 0.2], seed=7)
    train = train.checkpoint()
    risk.fit_late_return_model(train, mem, cat).write().save(f"{scratch}/model")
    from pyspark.ml import PipelineModel
    model = PipelineModel.load(f"{scratch}/model")
    scored = risk.score_loans(model, test, train, mem, cat)
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(scored)
    # Lateness in these tables is close to uniform (about one loan in five);
    # 0.51 is several standard errors above chance on the held-out fifth.
    assert auc > 0.51, auc


def test_worse_records_score_higher(spark, scratch):
    # Members and items 0 to 9 are late in i + 1 of 12 cases, in turn with punctual returns.
    day = dt.date(2022, 1, 1)
    rows = []
    for n in range(3600):
        member, item, start = n % 10, n // 10 % 10, day + dt.timedelta(n // 5)
        late = n // 100 * 7 % 12 <= (member + item) / 2
        rows.append(loan(n, member, item, start, start + dt.timedelta(14), start + dt.timedelta(20 if late else 10)))
    as_of = dt.date(2024, 6, 1)
    due = as_of + dt.timedelta(5)
    rows += [loan(9000, 0, 5, as_of, due), loan(9001, 9, 5, as_of, due), loan(9002, 5, 0, as_of, due), loan(9003, 5, 9, as_of, due),
             loan(9004, 0, 0, day, as_of - dt.timedelta(1)), loan(9005, 9, 9, day, None)]
    out = risk.late_return_risk(loans_df(spark, rows), members_df(spark, [member_row(i, f"m{i}") for i in range(10)]),
                                catalogue_df(spark, [item_row(i) for i in range(10)]), as_of, f"{scratch}/model")
    p = {r.loan_id: r.late_probability for r in out.collect()}
    assert p[9001] > p[9000] + 0.1 and p[9003] > p[9002] + 0.1
    assert (p[9004], p[9005]) == (1.0, 0.0)


def test_late_return_risk_scores_every_open_loan(spark, small_dir):
    out = jobs.late_return_risk(spark, small_dir)
    loans = jobs.overdue_fee(spark, small_dir).where("loan_return_date IS NULL")
    assert out.count() == loans.count()
    assert out.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
