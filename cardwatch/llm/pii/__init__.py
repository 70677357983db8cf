"""Detect and redact personally identifiable information (PII) and secrets.

``patterns`` detects unambiguous PII with rules. ``candidates`` generates other possible spans and
extracts format and context features. ``redaction`` classifies those candidates with boosted trees,
trained on annotated spans or on synthetic ones that ``planting`` injects into corpus text.
Names and street addresses are not detected.
"""
