SELECT epoch, round(train_loss, 6) AS train_loss, round(test_loss, 6) AS test_loss
FROM loss_history
WHERE epoch % 25 = 0
