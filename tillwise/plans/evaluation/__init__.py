"""Offline evaluation of recommenders against customer purchases."""
