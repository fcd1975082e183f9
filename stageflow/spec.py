"""The clinical column contract, thresholds and labels, as plain data.

Everything a rule or a cleaning step needs to know about the inputs lives
here, so jobs and tests read one definition instead of repeating literals.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feature:
    """One model input: its canonical name, where it comes from, and the form's rules."""

    name: str            # canonical column name used by the model
    visit_column: str    # column of the visit export table holding the raw text
    csv_header: str      # header of the same field in an uploaded CSV export
    display: str         # key shown in the assessment's input summary
    default: float       # value the assessment form uses when the field is unset
    low: float           # inclusive lower bound accepted by the form
    high: float          # inclusive upper bound accepted by the form
    whole: bool = False  # the form only accepts whole numbers


# The seven model inputs, in the model's order.
FEATURES: tuple[Feature, ...] = (
    Feature("age", "age", "Age (years)", "Age", 30.0, 0.0, 120.0, whole=True),
    Feature("updrs_iii", "updrs_iii_total", "UPDRS III total (-)", "UPDRS III", 0.0, 0.0, 200.0),
    Feature("disease_duration", "disease_duration",
            "Duration of disease from first symptoms (years)", "Disease Duration", 0.0, 0.0, 50.0),
    Feature("speech_score", "u_speech", "18. Speech", "Speech Score", 0.0, 0.0, 10.0),
    Feature("facial_expression", "u_facial_expression", "19. Facial Expression",
            "Facial Expression", 0.0, 0.0, 10.0),
    Feature("tremor_head", "u_tremor_head", "20. Tremor at Rest - head", "Tremor (Head)", 0.0, 0.0, 10.0),
    Feature("levodopa_mg_day", "levodopa_equiv", "Levodopa equivalent (mg/day)",
            "Levodopa (mg/day)", 0.0, 0.0, 2000.0),
)

FEATURE_NAMES: tuple[str, ...] = tuple(f.name for f in FEATURES)

# The training label: the rated Hoehn & Yahr stage.
LABEL = "hoehn_yahr"
LABEL_VISIT_COLUMN = "hoehn_yahr"
LABEL_CSV_HEADER = "Hoehn & Yahr scale (-)"

# CSV export header -> canonical name, applied once (never chained).
CSV_RENAMES: dict[str, str] = {**{f.csv_header: f.name for f in FEATURES}, LABEL_CSV_HEADER: LABEL}

# Raw visit columns whose cells are profiled and cleaned: the seven inputs and the label.
VISIT_NUMERIC_COLUMNS: tuple[str, ...] = tuple(f.visit_column for f in FEATURES) + (LABEL_VISIT_COLUMN,)

# The cell text that means "not recorded"; it must match the whole cell.
MISSING_TOKEN = "-"

# The 27 motor-scale item columns whose sum is the UPDRS III total.
UPDRS_ITEMS: tuple[str, ...] = (
    "u_speech", "u_facial_expression", "u_tremor_head",
    "u_rest_tremor_rue", "u_rest_tremor_lue", "u_rest_tremor_rle", "u_rest_tremor_lle",
    "u_action_tremor_r", "u_action_tremor_l",
    "u_rigidity_neck", "u_rigidity_rue", "u_rigidity_lue", "u_rigidity_rle", "u_rigidity_lle",
    "u_finger_taps_r", "u_finger_taps_l", "u_hand_movements_r", "u_hand_movements_l",
    "u_rapid_alternating_r", "u_rapid_alternating_l", "u_leg_agility_r", "u_leg_agility_l",
    "u_arising_from_chair", "u_posture", "u_gait", "u_postural_stability", "u_body_bradykinesia",
)

# Acoustic measures stored per speech task, in stored order.
SPEECH_MEASURES: tuple[str, ...] = (
    "timing entropy", "timing rate", "timing acceleration", "pause duration", "voiced duration",
    "gaping", "stop duration", "fricative decay", "respiration loudness",
    "pauses per respiration", "respiration rate", "respiratory latency",
)


@dataclass(frozen=True)
class Floor:
    """A motor-score floor: when UPDRS III exceeds `above`, the stage is at least `stage`."""

    above: float
    stage: float


# Motor-score floors, strongest first: > 50 lifts to 3.5, otherwise > 30 lifts to 2.5.
STAGE_FLOORS: tuple[Floor, ...] = (Floor(50.0, 3.5), Floor(30.0, 2.5))


@dataclass(frozen=True)
class Band:
    """A half-open stage band [previous upper, upper) with its labels."""

    upper: float | None  # exclusive upper bound; None for the last band
    severity: str        # label on the assessment page
    color: str           # display colour on the assessment page
    status: str          # status on the earlier bulk page
    legacy_severity: str  # severity on the earlier bulk page


# Severity bands on the unrounded stage, lowest first. Note the en dash in the
# current page's last label and the plain hyphen in the earlier page's.
BANDS: tuple[Band, ...] = (
    Band(1.0, "Healthy", "#00ff9f", "Healthy", "None"),
    Band(2.0, "Stage 1 (Mild)", "#9be564", "Parkinson's", "Stage 1 (Mild)"),
    Band(3.0, "Stage 2 (Moderate)", "#ffd166", "Parkinson's", "Stage 2 (Moderate)"),
    Band(4.0, "Stage 3 (Advanced)", "#ff8c42", "Parkinson's", "Stage 3 (Advanced)"),
    Band(None, "Stage 4–5 (Severe)", "#ff4b4b", "Parkinson's", "Stage 4-5 (Severe)"),
)


@dataclass(frozen=True)
class Rule:
    """An explanation rule: `feature` strictly above `above` adds `code`."""

    code: str
    feature: str
    above: float
    message: str


# Explanation rules in output order; all comparisons are strict and age has no rule.
RULES: tuple[Rule, ...] = (
    Rule("motor", "updrs_iii", 30.0, "The motor examination score is high."),
    Rule("tremor", "tremor_head", 2.0, "The head trembles clearly at rest."),
    Rule("facial", "facial_expression", 2.0, "The face shows little movement."),
    Rule("speech", "speech_score", 2.0, "Speech is noticeably affected."),
    Rule("duration", "disease_duration", 5.0, "Symptoms began more than five years ago."),
    Rule("medication", "levodopa_mg_day", 500.0, "The daily levodopa dose is high."),
)
FALLBACK_CODE = "all_low"
FALLBACK_MESSAGE = "No indicator is above its threshold."

# Status classes of the binary classifier.
STATUS_POSITIVE = "Parkinson's"
STATUS_NEGATIVE = "Healthy"

# Forest settings of the stage model.
DEFAULT_TREES = 300
DEFAULT_DEPTH = 10
DEFAULT_SEED = 42
DEFAULT_BINS = 64

# Width of a stage-distribution bin.
STAGE_BIN_WIDTH = 0.5
