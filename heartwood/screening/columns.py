"""Column names and categorical values for the heart-screening tables."""

ROW_ID = "row_id"
LABEL = "heart_disease"

MEASUREMENTS = ("age", "height", "weight")
MARKERS = ("cholesterol", "glucose", "blood_sugar")
HABITS = ("smoking", "drinking", "yoga", "exercise", "gym")
CATEGORIES = ("gender", *MARKERS, *HABITS)

# Raw patient features and model input features, each in a fixed order.
RAW_FEATURES = ("age", "gender", "height", "weight", *MARKERS, *HABITS)
MODEL_FEATURES = (*RAW_FEATURES, "bmi")
SCALED_FEATURES = (*MEASUREMENTS, "bmi")

# Canonical values for each categorical column.
MARKER_LEVELS = ("Low", "Medium", "High")
CATEGORY_VALUES = {
    "gender": ("Female", "Male"),
    **dict.fromkeys(MARKERS, MARKER_LEVELS),
    **dict.fromkeys(HABITS, ("No", "Yes")),
}
