from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tributo.operators.sla_model import alert_features, held_out_auc, open_rows
from tributo.plans import alerts as plans

AS_OF = "2026-01-10 00:00:00"


def test_scores_every_open_alert(spark):
    root = data_dir("sf0.01")
    alerts = plans.normalize_alerts(spark, root)
    scored = plans.sla_breach_model(spark, root)
    assert scored.count() == open_rows(alert_features(alerts, AS_OF)).count()
    bad = scored.where((F.col("breach_probability") < 0) | (F.col("breach_probability") > 1)).count()
    assert bad == 0


def test_held_out_ranking_beats_chance(spark):
    alerts = plans.normalize_alerts(spark, data_dir("sf0.1"))
    assert held_out_auc(alerts, AS_OF) > 0.5
