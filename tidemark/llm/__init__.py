"""Operators that turn crawled text into training data: extraction, filtering, de-duplication, mixing and scoring."""
