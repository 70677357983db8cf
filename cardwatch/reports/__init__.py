"""The stored fraud report and derived reports for analysts and investigators."""
