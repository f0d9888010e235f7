"""Detect, analyse and patch drift between the reported owners and the master register."""
