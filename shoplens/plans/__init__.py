"""The analytics jobs.

- ``profiling``  data profile, quality checks, sales/review/payment figures and the KPI summary
- ``rfm``        RFM metrics, quintile scores, segments and segment reports
- ``churn``      per-account churn features and the 180-day label
- ``model``      stratified split, fill and scale, boosted trees, evaluation, scoring, model selection
- ``evaluation`` confusion matrix, classification report and exact ROC AUC for labelled scores
- ``retention``  revenue at risk, retention scenarios and campaign sizing over scored accounts
- ``customers``  lifetime value, cohort retention and delivery performance per person or state
- ``approx``     dashboards for very large tables (distinct persons, quantiles, best sellers)
- ``loads``      catalog ingest, load totals and verification, validated lines, order upserts

Each module has functions over DataFrames and job functions taking
``(spark, folder)``, where ``folder`` holds one Parquet table per name.
"""
