"""Batch jobs over a folder of call tables.

Each job takes a session and the folder that holds ``call_segments``,
``call_metadata``, ``recording_files``, ``emotion_results`` and
``call_insights`` as ``<name>.parquet``, and returns the result DataFrame
without running it.  Run one from the command line with::

    python -m callscope.jobs <job> <tables_folder> [<output_folder>]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import emotions as em
from callscope.operators import insights as ins
from callscope.operators import intervals as iv
from callscope.operators import segments as seg
from callscope.operators import transcripts as tr
from callscope.operators.clients import onnx_classifier_factory
from callscope.plans import (calibration, insights_job, segment_tables,
                             stored_audio)
from callscope.plans import reports as rp
from callscope.session import new_work_dir
from callscope.sources.tables import read_named, read_segments, table_path


def _segments(spark, folder):
    return read_named(spark, folder, "call_segments")


def _emotions(spark, folder):
    return read_named(spark, folder, "emotion_results")


def _insights(spark, folder):
    return read_named(spark, folder, "call_insights")


def _metadata(spark, folder):
    return read_named(spark, folder, "call_metadata")


def _listing(spark, folder):
    return read_named(spark, folder, "recording_files")


def _audio(spark, folder):
    return read_named(spark, folder, "recording_audio")


def _classifier(spark, folder):
    """The exported classifier stored beside the tables."""
    model = read_named(spark, folder, "emotion_model").select("content").first()
    return onnx_classifier_factory(bytes(model["content"]))


# --- stored recordings, models and replies -----------------------------------

def export_segment_audio(spark, folder):
    """Every segment's 16 kHz waveform from the recordings in the tables."""
    return stored_audio.export_segment_audio(
        _segments(spark, folder), _audio(spark, folder)).rows


def classify_segments_model(spark, folder):
    """Label the valid segments of pending calls with the stored classifier."""
    segments = _segments(spark, folder)
    return stored_audio.classify_segments(
        segments, seg.pending_calls(segments, _emotions(spark, folder)),
        _audio(spark, folder), _classifier(spark, folder))


def emotion_model_evaluation(spark, folder):
    """The stored classifier against human listeners, label by label."""
    return stored_audio.evaluate_classifier(
        read_named(spark, folder, "labelled_chunks"), _audio(spark, folder),
        _classifier(spark, folder)).rows


def recording_samples(spark, folder):
    """The stored recordings as 16 kHz samples, in blocks of ten seconds."""
    return stored_audio.store_samples(_audio(spark, folder)).rows


def calibrate_emotion_confidence(spark, folder):
    """The confidence's current temperature and the one that fits human
    listeners best."""
    return calibration.calibrate_confidence(
        read_named(spark, folder, "labelled_chunks"), _audio(spark, folder),
        _classifier(spark, folder)).rows


def call_insights_model(spark, folder):
    """Insights of pending calls from the recorded language-model replies."""
    segments = _segments(spark, folder)
    pending = seg.pending_calls(segments, _insights(spark, folder),
                                "file_name")
    return insights_job.recorded_insights(
        segments, pending, _metadata(spark, folder),
        read_named(spark, folder, "llm_replies")).rows


# --- segments ----------------------------------------------------------------

def load_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Store usable segments and quarantined ones in a table each, in the shared
    folder, and return the rows of both with status, channel and role."""
    raw = read_segments(spark, table_path(folder, "call_segments"))
    clean, quarantined = segment_tables.store_segments(
        raw, new_work_dir(spark, "clean-segments"),
        new_work_dir(spark, "quarantined-segments"))
    return clean.union(quarantined)


def distinct_calls(spark, folder):
    return seg.distinct_calls(_segments(spark, folder))


def pending_emotion_calls(spark, folder):
    return seg.pending_calls(_segments(spark, folder), _emotions(spark, folder))


def pending_insight_calls(spark, folder):
    return seg.pending_calls(_segments(spark, folder),
                             _insights(spark, folder), "file_name").drop(
        "first_ingested_at")


def pending_calls_limited(spark, folder, max_calls: int = 100):
    return seg.first_pending_calls(pending_emotion_calls(spark, folder),
                                   max_calls)


def commit_groups(spark, folder, calls_per_commit: int = 5):
    return seg.commit_groups(pending_emotion_calls(spark, folder),
                             calls_per_commit)


def sample_bounds(spark, folder):
    return seg.sample_bounds(_segments(spark, folder))


def truncate_segment_text(spark, folder):
    return seg.truncate_text(_segments(spark, folder))


def segment_text_flags(spark, folder):
    return seg.text_flags(_segments(spark, folder))


def segment_repeats(spark, folder):
    return seg.segment_repeats(_segments(spark, folder))


def dedup_segments(spark, folder):
    """Store each segment once, in a table in the shared folder."""
    return segment_tables.store_distinct_segments(
        _segments(spark, folder), new_work_dir(spark, "distinct-segments"))


def call_segment_profile(spark, folder):
    return seg.call_segment_profile(_segments(spark, folder))


def speaker_label_profile(spark, folder):
    return seg.speaker_label_profile(_segments(spark, folder))


def words_per_speaker(spark, folder):
    return seg.words_per_speaker(_segments(spark, folder))


def segment_duration_quantiles(spark, folder):
    return seg.duration_quantiles(_segments(spark, folder))


def approx_daily_calls(spark, folder):
    return seg.approx_daily_calls(_segments(spark, folder))


def segment_manifest(spark, folder):
    segments = _segments(spark, folder)
    return seg.segment_manifest(
        segments, seg.pending_calls(segments, _emotions(spark, folder)))


def talk_time_by_speaker(spark, folder):
    return iv.talk_time(_segments(spark, folder))


def longest_silence(spark, folder):
    return iv.longest_silence(_segments(spark, folder))


def crosstalk_overlaps(spark, folder):
    return iv.crosstalk(_segments(spark, folder))


# --- transcripts ---------------------------------------------------------------

def speaker_lines(spark, folder):
    return tr.speaker_lines(_segments(spark, folder))


def build_transcripts(spark, folder):
    return tr.build_transcripts(_segments(spark, folder))


def build_prompts(spark, folder):
    return tr.build_prompts(tr.build_transcripts(_segments(spark, folder)))


# --- registry and recordings -------------------------------------------------

def registry_check(spark, folder):
    return ins.registry_check(_metadata(spark, folder),
                              _segments(spark, folder))


def registry_call_dates(spark, folder):
    return ins.registry_call_dates(_metadata(spark, folder))


def duration_mismatch(spark, folder):
    return rp.duration_mismatch(_metadata(spark, folder),
                                _segments(spark, folder))


def daily_call_volume(spark, folder):
    return rp.daily_call_volume(_metadata(spark, folder),
                                _segments(spark, folder),
                                _emotions(spark, folder),
                                _insights(spark, folder))


def recording_inventory(spark, folder):
    return rp.recording_inventory(_segments(spark, folder),
                                  _listing(spark, folder))


def pending_recordings(spark, folder):
    return rp.pending_recordings(_segments(spark, folder),
                                 _emotions(spark, folder),
                                 _listing(spark, folder))


def pending_backlog(spark, folder):
    return rp.pending_backlog(_segments(spark, folder),
                              _emotions(spark, folder),
                              _insights(spark, folder))


# --- emotion table -----------------------------------------------------------

def emotion_label_counts(spark, folder):
    return em.label_counts(_emotions(spark, folder))


def call_emotion_summary(spark, folder):
    return em.call_emotion_summary(_emotions(spark, folder))


def patient_emotion_shift(spark, folder):
    return em.patient_emotion_shift(_emotions(spark, folder))


def confidence_histogram(spark, folder):
    return em.confidence_histogram(_emotions(spark, folder))


def emotion_repeat_commits(spark, folder):
    return em.repeat_commits(_emotions(spark, folder))


def distress_episodes(spark, folder):
    """Where patients stay distressed, with what is said there."""
    return em.distress_episodes(_emotions(spark, folder))


def emotion_table_audit(spark, folder):
    return em.audit(_emotions(spark, folder))


def emotion_coverage(spark, folder):
    return em.coverage(_segments(spark, folder), _emotions(spark, folder))


def unscored_late_segments(spark, folder):
    return em.unscored_late_segments(_segments(spark, folder),
                                     _emotions(spark, folder))


# --- insights table ----------------------------------------------------------

def extract_json_object(spark, folder):
    return ins.extract_json_object(_insights(spark, folder))


def insight_conflicts(spark, folder):
    return ins.insight_conflicts(_insights(spark, folder))


def insight_consensus(spark, folder):
    return ins.insight_consensus(_insights(spark, folder))


def insight_value_domains(spark, folder):
    return ins.insight_value_domains(_insights(spark, folder))


def topic_counts(spark, folder):
    return ins.topic_counts(_insights(spark, folder))


def topic_evidence(spark, folder):
    return rp.topic_evidence(_insights(spark, folder),
                             _segments(spark, folder))


def topic_trend_weekly(spark, folder):
    return ins.topic_trend_weekly(_insights(spark, folder))


def approx_top_topics(spark, folder):
    return ins.approx_top_topics(_insights(spark, folder))


# --- combined reports ----------------------------------------------------------

def call_overview(spark, folder):
    return rp.call_overview(_emotions(spark, folder), _insights(spark, folder))


def followup_priority(spark, folder, k: int = 50):
    return rp.followup_priority(call_overview(spark, folder), k)


def provider_scorecard(spark, folder):
    return rp.provider_scorecard(_metadata(spark, folder),
                                 _insights(spark, folder),
                                 _emotions(spark, folder))


def provider_emotion_profile(spark, folder):
    return rp.provider_emotion_profile(_metadata(spark, folder),
                                       _emotions(spark, folder))


def sentiment_vs_distress(spark, folder):
    return rp.sentiment_vs_distress(_insights(spark, folder),
                                    _emotions(spark, folder))


def distress_by_topic(spark, folder):
    return rp.distress_by_topic(_insights(spark, folder),
                                _emotions(spark, folder))


def unresolved_billing_calls(spark, folder):
    return rp.unresolved_billing_calls(_insights(spark, folder),
                                       _metadata(spark, folder))


JOBS = {name: fn for name, fn in dict(globals()).items()
        if callable(fn) and not name.startswith("_")
        and getattr(fn, "__module__", None) == __name__ and name != "main"}


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print("usage: python -m callscope.jobs <job> <tables_folder> "
              "[<output_folder>]\njobs: " + ", ".join(sorted(JOBS)))
        return 2
    from callscope.session import build_session
    spark = build_session()
    df = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("overwrite").parquet(argv[2])
    else:
        df.show(truncate=80)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
