"""Code values used in the platform's tables. Comparisons always use exact matching."""

# actions.type_id
SAVE = 1
LOGIN = 2

# jobs.state
WAITING = "WAITING"
RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"

# jobs.type for the four document operations
CREATE_DOCUMENT = "Create Document"
DUPLICATE_DOCUMENT = "Duplicate Document"
EXPORT_DOCUMENT = "Export Document"
DELETE_DOCUMENT = "Delete Document"

# jobs.module_name for layout analysis, handwriting recognition (HTR) and keyword search
LAYOUT_MODULES = ("NcsrLaModule", "LaModule")
HTR_MODULES = ("CITlabHtrAppModule",)
KEYWORD_MODULES = ("KwsModule",)

# jobs.job_impl for each engine whose runtime is reported
ENGINES = {
    "htr": ("CITlabHtrJob",),
    "ocr": ("FinereaderOcrJob",),
    "layout": ("CITlabAdvancedLaJobMultiThread",),
    "training": ("CITlabHtrTrainingJob", "CITlabHtrPlusTrainingJob"),
}

# Substring of session_history.useragent that identifies the mobile scanning client
MOBILE_MARKER = "Android"

# Substrings of session_history.useragent that identify each client platform. The first match wins:
# Android user agents also contain "Linux", and iPad user agents also contain "Macintosh".
PLATFORM_MARKERS = {
    "android": (MOBILE_MARKER,),
    "ios": ("iPhone", "iPad"),
    "windows": ("Windows",),
    "mac": ("Macintosh",),
    "linux": ("Linux",),
}
