"""Default PII masking rules for English and Chinese carrier texts, in the order they are applied."""

from tradequay.operators.redaction import MaskRule

# Labels that precede a name or address. Unlabelled names are indistinguishable from place names and are not masked.
SIGNATURE_LABELS = ("signed for by", "signed by", "received by")
NAME_LABELS = ("recipient", "consignee", "receiver")
CHINESE_NAME_LABELS = ("签收人", "收件人", "联系人", "姓名")
ADDRESS_LABELS = ("delivery address", "address")
CHINESE_ADDRESS_LABELS = ("详细地址",)
STREET_WORDS = (
    "street|st|road|rd|avenue|ave|lane|ln|drive|dr|boulevard|blvd|way|court|ct"
)

# Regex patterns for PII.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
INTERNATIONAL_PHONE = r"\+[0-9][0-9() .-]{6,}[0-9]"
LONG_PHONE = r"(?:[0-9][ .()-]?){9,14}[0-9]"
SEPARATOR = "[:：-]"
NAME = "[A-Za-z][A-Za-z .'-]{1,40}"
CHINESE_NAME = "[一-龥·]{2,10}"
ADDRESS = "[^,;，；]{3,100}"
STREET_ADDRESS = (
    rf"[0-9]{{1,6}} +[A-Za-z0-9 .'-]{{2,60}} +(?i:{STREET_WORDS})(?:[ ,.;]|\z)"
)
HOUSE_NUMBER = "[一-龥]{2,}(?:省|市|区|县|镇|街道|路|街|巷|弄)[一-龥A-Za-z0-9-]{0,30}[0-9一二三四五六七八九十百]+号"


def _anchor_to_run_start(char_class: str, pattern: str) -> str:
    """Anchor a pattern that starts with an unbounded run, so it finds the same matches without retrying mid-run."""
    return rf"(?:\G|(?<!{char_class})){pattern}"


EMAIL_SEARCH = _anchor_to_run_start("[A-Za-z0-9._%+-]", EMAIL)

# Prefilter substrings: a pattern can only match text that contains at least one of its cues.
_DIGIT_CUES = tuple("0123456789")
_ENGLISH_LABEL_CUES = ("sign", "rec", "address")
_CHINESE_LABEL_CUES = ("人", "名", "址")


def _english_label_rules(
    labels: tuple[str, ...], value_pattern: str, replacement: str
) -> list[MaskRule]:
    return [
        MaskRule(
            f"(?i:{label}){value_pattern}", label + replacement, _ENGLISH_LABEL_CUES
        )
        for label in labels
    ]


def _chinese_label_rules(
    labels: tuple[str, ...], value_pattern: str, placeholder: str
) -> list[MaskRule]:
    return [
        MaskRule(
            f"{label} *{SEPARATOR}? *{value_pattern}",
            f"{label}：{placeholder}",
            _CHINESE_LABEL_CUES,
        )
        for label in labels
    ]


MASK_RULES = (
    MaskRule(EMAIL_SEARCH, "[EMAIL]", ("@",)),
    MaskRule(INTERNATIONAL_PHONE, "[PHONE]", _DIGIT_CUES),
    MaskRule(LONG_PHONE, "[PHONE]", _DIGIT_CUES),
    *_english_label_rules(SIGNATURE_LABELS, f" +{NAME}", " [NAME]"),
    *_english_label_rules(NAME_LABELS, f" *{SEPARATOR} *{NAME}", ": [NAME]"),
    *_chinese_label_rules(CHINESE_NAME_LABELS, CHINESE_NAME, "[NAME]"),
    *_english_label_rules(ADDRESS_LABELS, f" *{SEPARATOR}? *{ADDRESS}", ": [ADDRESS]"),
    *_chinese_label_rules(CHINESE_ADDRESS_LABELS, ADDRESS, "[ADDRESS]"),
    MaskRule(STREET_ADDRESS, "[ADDRESS]", _DIGIT_CUES),
    MaskRule(_anchor_to_run_start("[一-龥]", HOUSE_NUMBER), "[ADDRESS]", ("号",)),
)
