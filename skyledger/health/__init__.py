"""Refresh run health across deployments: scores, recommendations, history and champion models."""
