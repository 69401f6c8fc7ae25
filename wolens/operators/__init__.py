"""Composable ``DataFrame -> DataFrame`` operators over work-order tables."""
