"""Registry of queries by name. Each takes `(spark, data_dir)` and returns a DataFrame."""

from featurelab.plans.clicks.cleaning import (
    clean_clicks,
    cleaning_report,
    duplicate_key_audit,
)
from featurelab.plans.clicks.encoders import (
    event_drift_report,
    extend_ordinal_codes,
    ordinal_codes,
    transform_later_clicks,
)
from featurelab.plans.clicks.features import (
    category_device_counts,
    click_features,
    point_in_time_features,
    product_features,
    user_month_features,
)
from featurelab.plans.clicks.generation import generate_clicks, generate_skewed_clicks
from featurelab.plans.clicks.layout import (
    partition_clicks_by_user,
    rebalance_clicks,
    split_train_test,
)
from featurelab.plans.clicks.profiles import (
    approx_hot_keys,
    approx_measure_quantiles,
    approx_reach,
    calendar_activity,
    column_ranges,
    hot_key_aggregate,
    key_skew,
    preview_clicks,
)
from featurelab.plans.clicks.replay import replay_clicks_as_messages
from featurelab.plans.clicks.updates import (
    incremental_user_features,
    merge_events_into_clicks,
)
from featurelab.plans.labelled.deliveries import infer_csv_types, read_labelled_csv
from featurelab.plans.labelled.preparation import (
    prepare_labelled_snapshot,
    versioned_snapshots,
)
from featurelab.plans.labelled.samples import split_exact_size, standardize_on_train
from featurelab.plans.runs.logged import (
    best_run_per_data_version,
    compare_logged_runs,
    quality_gate,
)
from featurelab.plans.runs.scored import (
    approx_class_auc,
    class_report,
    evaluate_runs,
    gate_scored_runs,
    roc_curves,
)
from featurelab.plans.scoring.requests import (
    compare_staging_with_production,
    score_requests_as_served,
    score_requests_with_forest,
    validate_requests,
)
from featurelab.plans.scoring.samples import (
    backtest_model_versions,
    predict_class_probabilities,
)
from featurelab.plans.training.categories import train_on_text_labels
from featurelab.plans.training.coefficients import train_logistic, train_multinomial
from featurelab.plans.training.experiments import (
    compare_solvers,
    cross_validate_logistic,
    sweep_regularization,
    train_and_evaluate,
    train_on_delivered_csv,
)
from featurelab.plans.training.forests import compare_forest_with_logistic, train_forest
from featurelab.plans.training.promotion import promote_staging_model
from featurelab.plans.training.spend import train_on_click_features
from featurelab.plans.training.workflow import prepare_train_register
from featurelab.streaming.activity import (
    stream_category_windows,
    stream_dedupe_events,
    stream_sliding_device_activity,
    stream_user_features,
    stream_user_sessions,
)
from featurelab.streaming.delivery import (
    stream_burst_minutes,
    stream_delay_quantiles,
    stream_late_events,
)
from featurelab.streaming.enrichment import stream_enrich_events
from featurelab.streaming.inference import stream_score_clicks
from featurelab.streaming.messages import (
    audit_message_topic,
    consume_event_stream,
    publish_event_stream,
    stream_clean_clicks,
)
from featurelab.streaming.refresh import refresh_features_from_topic
from featurelab.streaming.serving import (
    score_request_stream,
    stream_forest_answers,
    stream_scoring_monitor,
)
from featurelab.streaming.training import (
    stream_confusion_counts,
    stream_scaler_statistics,
)

QUERIES = {
    query.__name__: query
    for query in (
        clean_clicks,
        cleaning_report,
        duplicate_key_audit,
        ordinal_codes,
        extend_ordinal_codes,
        transform_later_clicks,
        event_drift_report,
        click_features,
        user_month_features,
        product_features,
        category_device_counts,
        point_in_time_features,
        generate_clicks,
        generate_skewed_clicks,
        partition_clicks_by_user,
        rebalance_clicks,
        split_train_test,
        preview_clicks,
        column_ranges,
        calendar_activity,
        key_skew,
        hot_key_aggregate,
        approx_reach,
        approx_hot_keys,
        approx_measure_quantiles,
        replay_clicks_as_messages,
        merge_events_into_clicks,
        incremental_user_features,
        read_labelled_csv,
        infer_csv_types,
        prepare_labelled_snapshot,
        versioned_snapshots,
        standardize_on_train,
        split_exact_size,
        quality_gate,
        compare_logged_runs,
        best_run_per_data_version,
        evaluate_runs,
        class_report,
        roc_curves,
        approx_class_auc,
        gate_scored_runs,
        validate_requests,
        score_requests_with_forest,
        score_requests_as_served,
        compare_staging_with_production,
        predict_class_probabilities,
        backtest_model_versions,
        train_logistic,
        train_multinomial,
        train_and_evaluate,
        train_on_delivered_csv,
        sweep_regularization,
        compare_solvers,
        cross_validate_logistic,
        train_forest,
        compare_forest_with_logistic,
        train_on_click_features,
        prepare_train_register,
        promote_staging_model,
        train_on_text_labels,
        stream_dedupe_events,
        stream_user_features,
        stream_category_windows,
        stream_sliding_device_activity,
        stream_user_sessions,
        stream_burst_minutes,
        stream_late_events,
        stream_delay_quantiles,
        stream_enrich_events,
        publish_event_stream,
        consume_event_stream,
        stream_clean_clicks,
        audit_message_topic,
        score_request_stream,
        stream_forest_answers,
        stream_scoring_monitor,
        stream_confusion_counts,
        stream_scaler_statistics,
        refresh_features_from_topic,
        stream_score_clicks,
    )
}
