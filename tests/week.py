"""Sample data for one reporting week, small enough to compute the expected metrics by hand."""

from datetime import date

AS_OF = date(2024, 1, 8)

ANDROID = 100
DESKTOP = 101
LOWER_CASE_ANDROID = 102


def _make_action_row(user_id, user_name, type_id, time):
    return {
        "user_id": user_id,
        "user_name": user_name,
        "type_id": type_id,
        "time": time,
    }


def _make_job_row(userid, docid, started, session=DESKTOP, **overrides):
    return {
        "userid": userid,
        "docid": docid,
        "session_history_id": session,
        "state": "FINISHED",
        "started": started,
        "starttime": 0,
        "endtime": 1000,
        **overrides,
    }


_HTR_JOB_FIELDS = {"module_name": "CITlabHtrAppModule", "job_impl": "CITlabHtrJob"}
_OCR_JOB_FIELDS = {"job_impl": "FinereaderOcrJob"}
_LAYOUT_JOB_FIELDS = {"job_impl": "CITlabAdvancedLaJobMultiThread", "endtime": 60_000}
_HTR_TRAINING_JOB_FIELDS = {"job_impl": "CITlabHtrTrainingJob"}
_HTR_PLUS_TRAINING_JOB_FIELDS = {"job_impl": "CITlabHtrPlusTrainingJob"}

INPUT_TABLES = {
    "actions": [
        _make_action_row(1, "ann", 2, "2024-01-01"),
        _make_action_row(1, "ann", 2, "2024-01-03 09:00"),
        _make_action_row(2, "bob", 2, "2024-01-08"),
        _make_action_row(3, "cy", 2, "2024-01-08 00:00:01"),
        _make_action_row(4, "dee", 2, "2023-12-31 23:59:59"),
        _make_action_row(None, None, 2, "2024-01-04 10:00"),
        _make_action_row(1, "ann", 1, "2024-01-03 09:05"),
        _make_action_row(1, "ann", 1, "2024-01-03 09:06"),
        _make_action_row(2, "bob", 1, "2024-01-05 12:00"),
        _make_action_row(None, None, 1, "2024-01-05 13:00"),
        _make_action_row(3, "cy", 3, "2024-01-05 14:00"),
    ],
    "jobs": [
        _make_job_row("ann", 10, "2024-01-02", ANDROID, type="Create Document"),
        _make_job_row(
            "ann", 10, "2024-01-03", ANDROID, type="Export Document", state="FAILED"
        ),
        _make_job_row("bob", 20, "2024-01-03", type="Duplicate Document"),
        _make_job_row(
            "bob", 30, "2024-01-04", LOWER_CASE_ANDROID, type="Delete Document"
        ),
        _make_job_row(
            "ann",
            10,
            "2024-01-04",
            **_HTR_JOB_FIELDS,
            endtime=3_661_999,
            total_work=4,
            pages="1-3,5",
        ),
        _make_job_row(
            "bob",
            20,
            "2024-01-04",
            **_HTR_JOB_FIELDS,
            state="FAILED",
            total_work=2,
            pages="2,2,x,9-7",
        ),
        _make_job_row(
            "cy", 20, "2024-01-05", None, **_HTR_JOB_FIELDS, endtime=None, total_work=1
        ),
        _make_job_row(
            "bob", 20, "2024-01-05", **_OCR_JOB_FIELDS, endtime=59_999, total_work=3
        ),
        _make_job_row(
            "ann",
            10,
            "2024-01-06",
            **_LAYOUT_JOB_FIELDS,
            module_name="LaModule",
            total_work=2,
        ),
        _make_job_row(
            "bob", 20, "2024-01-06", **_LAYOUT_JOB_FIELDS, module_name="NcsrLaModule"
        ),
        _make_job_row("cy", 10, "2024-01-07", ANDROID, module_name="KwsModule"),
        _make_job_row(
            "ann",
            None,
            "2024-01-07",
            **_HTR_TRAINING_JOB_FIELDS,
            endtime=2_160_000_000,
            total_work=50,
        ),
        _make_job_row(
            "ann",
            None,
            "2024-01-08",
            **_HTR_PLUS_TRAINING_JOB_FIELDS,
            endtime=3_600_000,
            total_work=10,
        ),
        _make_job_row("dee", 10, "2023-12-20", ANDROID, type="Export Document"),
    ],
    "images": [
        {"created": created}
        for created in (
            "2024-01-02",
            "2024-01-02",
            "2023-12-01",
            "2024-01-05",
            "2024-01-06",
        )
    ],
    "doc_pages": [
        {"docid": docid, "image_id": image_id}
        for docid, image_id in ((10, 1), (10, 2), (10, 3), (20, 1), (30, 5), (10, 1))
    ],
    "doc_md": [{"docid": 10, "uploader": "ann"}, {"docid": 20, "uploader": "bob"}],
    "session_history": [
        {"session_history_id": ANDROID, "useragent": "Scanner (Linux; Android 9)"},
        {"session_history_id": DESKTOP, "useragent": "Browser (X11; Linux)"},
        {"session_history_id": LOWER_CASE_ANDROID, "useragent": "android-sync"},
    ],
    "htr": [
        {"created": "2024-01-02", "nr_of_words": 1000},
        {"created": "2024-01-07"},
        {"created": "2023-11-01", "nr_of_words": 500},
    ],
    "users": [
        {"created": "2023-06-01", "is_active": True},
        {"created": "2024-01-01", "is_active": True},
        {"created": "2024-01-05", "is_active": False},
        {"created": "2023-12-01", "is_active": True},
        {"created": "2024-01-09", "is_active": True},
    ],
}

# Metric name -> (value, extra)
EXPECTED_METRICS = {
    "active_users": (2, None),
    "save_actions": (4, None),
    "new_users": (1, None),
    "jobs_started": (13, None),
    "documents_created": (1, None),
    "documents_duplicated": (1, None),
    "documents_exported": (1, None),
    "documents_deleted": (1, None),
    "layout_jobs": (2, None),
    "htr_jobs": (3, None),
    "keyword_searches": (1, None),
    "image_uploads": (4, None),
    "mobile_uploads": (12, None),
    "models_created": (2, 1000),
    "htr_runtime": (3_661_999, 5),
    "ocr_runtime": (59_999, 3),
    "layout_runtime": (120_000, 2),
    "training_runtime": (2_163_600_000, 60),
    "total_users": (5, None),
    "total_activated_users": (4, None),
    "total_models": (3, None),
    "total_images": (5, None),
    "total_mobile_images": (16, None),
}
